-- For every absence call, the first attended completed batch session after it.
WITH calls AS (
    SELECT DISTINCT student_id, call_closed_date FROM (SELECT DISTINCT
        "Student_Lead_Id" AS student_id,
        make_timestamp(epoch_us("ClosedDate") + 19800000000) AS call_closed_date,
        trim(replace(split_part("Description", ':', 2), 'seconds', '')) AS call_duration_seconds,
        "Lead_Grade" AS student_grade
    FROM tickets
    WHERE "CLM_Query_Type" = 'absenteeism_call' AND "Priority" = 'medium'
      AND "Status" = 'closed' AND "GeoGraphy" = 'IND' AND "Description" <> '..')
), s AS (
    SELECT lead_id, session_id, batch_id, start_time_ist, is_present FROM student_sessions
    WHERE session_type = 'Batch Session' AND session_status = 'completed' AND is_present = 1
), ranked AS (
    SELECT c.student_id, c.call_closed_date, s.session_id, s.start_time_ist,
           row_number() OVER (PARTITION BY c.student_id, c.call_closed_date
                              ORDER BY s.start_time_ist, s.session_id NULLS FIRST, s.batch_id NULLS FIRST) AS rn
    FROM calls c JOIN s ON s.lead_id = c.student_id AND s.start_time_ist > c.call_closed_date
)
SELECT c.student_id, c.call_closed_date, r.session_id AS next_attended_session_id,
       r.start_time_ist AS next_attended_start,
       (epoch_us(r.start_time_ist) - epoch_us(c.call_closed_date)) / 3600000000.0 AS hours_to_return
FROM calls c LEFT JOIN ranked r
  ON r.student_id = c.student_id AND r.call_closed_date = c.call_closed_date AND r.rn = 1
