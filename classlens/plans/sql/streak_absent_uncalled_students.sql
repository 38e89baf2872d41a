-- Students whose last two completed batch sessions were missed and who got no call since.
WITH s AS (
    SELECT lead_id, start_time_ist, session_id, batch_id, is_present,
           row_number() OVER (PARTITION BY lead_id ORDER BY start_time_ist DESC, session_id DESC NULLS LAST,
                              batch_id DESC NULLS LAST, is_present DESC NULLS LAST) AS rn
    FROM student_sessions
    WHERE lead_id IS NOT NULL AND session_type = 'Batch Session' AND session_status = 'completed'
      AND start_time_ist < TIMESTAMP '2025-10-20 00:00:00'
), calls AS (
    SELECT student_id, max(call_closed_date) AS last_call FROM (SELECT DISTINCT
        "Student_Lead_Id" AS student_id,
        make_timestamp(epoch_us("ClosedDate") + 19800000000) AS call_closed_date,
        trim(replace(split_part("Description", ':', 2), 'seconds', '')) AS call_duration_seconds,
        "Lead_Grade" AS student_grade
    FROM tickets
    WHERE "CLM_Query_Type" = 'absenteeism_call' AND "Priority" = 'medium'
      AND "Status" = 'closed' AND "GeoGraphy" = 'IND' AND "Description" <> '..') c GROUP BY student_id
)
SELECT a.lead_id AS student_id, a.start_time_ist AS last_absent_start, b.start_time_ist AS prev_absent_start,
       a.batch_id AS last_batch_id
FROM s a JOIN s b ON a.lead_id = b.lead_id AND a.rn = 1 AND b.rn = 2
LEFT JOIN calls c ON c.student_id = a.lead_id
WHERE a.is_present = 0 AND b.is_present = 0 AND (c.last_call IS NULL OR c.last_call < b.start_time_ist)
