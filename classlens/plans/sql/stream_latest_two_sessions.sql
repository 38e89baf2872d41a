-- Each student's latest and second-latest completed batch session rows.
WITH s AS (
    SELECT lead_id, start_time_ist, session_id, is_present,
           row_number() OVER (PARTITION BY lead_id ORDER BY start_time_ist DESC, session_id DESC NULLS LAST,
                              is_present DESC NULLS LAST) AS rn
    FROM student_sessions
    WHERE lead_id IS NOT NULL AND session_type = 'Batch Session' AND session_status = 'completed'
)
SELECT a.lead_id AS student_id, a.start_time_ist AS last1_start, a.session_id AS last1_session_id,
       a.is_present AS last1_is_present, b.start_time_ist AS last2_start, b.session_id AS last2_session_id,
       b.is_present AS last2_is_present
FROM s a LEFT JOIN s b ON b.lead_id = a.lead_id AND b.rn = 2
WHERE a.rn = 1
