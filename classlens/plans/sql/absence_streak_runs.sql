-- Runs of two or more consecutive missed completed batch sessions per student.
WITH s AS (
    SELECT DISTINCT * FROM student_sessions
    WHERE lead_id IS NOT NULL AND session_type = 'Batch Session' AND session_status = 'completed'
), o AS (
    SELECT lead_id, start_time_ist, coalesce(is_present = 0, false) AS missed,
           row_number() OVER (PARTITION BY lead_id ORDER BY start_time_ist, session_id NULLS FIRST, is_present NULLS FIRST) AS rn
    FROM s
), g AS (
    SELECT *, rn - row_number() OVER (PARTITION BY lead_id, missed ORDER BY rn) AS grp FROM o
)
SELECT lead_id AS student_id, min(start_time_ist) AS run_start, max(start_time_ist) AS run_end, count(*) AS run_length
FROM g WHERE missed
GROUP BY lead_id, grp
HAVING count(*) >= 2
