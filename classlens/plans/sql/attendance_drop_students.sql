-- Students whose attendance of completed batch sessions fell by at least 0.25
-- between the 28 days before 2025-10-06 and the 14 days from then to 2025-10-20
-- (local time, half-open), with at least two sessions in each window, and
-- whether an absence call was closed in the recent window.
WITH s AS (
    SELECT DISTINCT lead_id, start_time_ist, session_id, is_present, batch_id, teacher_id, session_type, session_status
    FROM student_sessions
    WHERE lead_id IS NOT NULL AND session_type = 'Batch Session' AND session_status = 'completed'
      AND start_time_ist >= TIMESTAMP '2025-09-08 00:00:00' AND start_time_ist < TIMESTAMP '2025-10-20 00:00:00'
), per AS (
    SELECT lead_id AS student_id,
           count(*) FILTER (WHERE start_time_ist < TIMESTAMP '2025-10-06 00:00:00') AS earlier_sessions,
           count(*) FILTER (WHERE start_time_ist < TIMESTAMP '2025-10-06 00:00:00' AND is_present = 1) AS earlier_attended,
           count(*) FILTER (WHERE start_time_ist >= TIMESTAMP '2025-10-06 00:00:00') AS recent_sessions,
           count(*) FILTER (WHERE start_time_ist >= TIMESTAMP '2025-10-06 00:00:00' AND is_present = 1) AS recent_attended
    FROM s GROUP BY lead_id
), rated AS (
    SELECT *, earlier_attended / earlier_sessions AS earlier_rate, recent_attended / recent_sessions AS recent_rate
    FROM per WHERE earlier_sessions >= 2 AND recent_sessions >= 2
), calls AS (
    SELECT DISTINCT "Student_Lead_Id" AS student_id
    FROM tickets
    WHERE "CLM_Query_Type" = 'absenteeism_call' AND "Priority" = 'medium'
      AND "Status" = 'closed' AND "GeoGraphy" = 'IND' AND "Description" <> '..'
      AND "Student_Lead_Id" IS NOT NULL
      AND make_timestamp(epoch_us("ClosedDate") + 19800000000) >= TIMESTAMP '2025-10-06 00:00:00'
      AND make_timestamp(epoch_us("ClosedDate") + 19800000000) < TIMESTAMP '2025-10-20 00:00:00'
)
SELECT r.student_id, r.earlier_sessions, r.earlier_attended, r.recent_sessions, r.recent_attended,
       r.earlier_rate, r.recent_rate, c.student_id IS NOT NULL AS called_in_recent_window
FROM rated r LEFT JOIN calls c ON r.student_id = c.student_id
WHERE r.earlier_rate - r.recent_rate >= 0.25
