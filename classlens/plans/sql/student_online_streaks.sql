-- Per student with completed batch sessions: sessions, sessions attended, and the
-- longest run of consecutive attended sessions (earliest when several tie).
WITH s AS (
    SELECT DISTINCT lead_id, start_time_ist, session_id, is_present, batch_id, teacher_id, session_type, session_status
    FROM student_sessions
    WHERE lead_id IS NOT NULL AND session_type = 'Batch Session' AND session_status = 'completed'
), o AS (
    SELECT lead_id, start_time_ist, coalesce(is_present = 1, false) AS att,
           row_number() OVER (PARTITION BY lead_id ORDER BY start_time_ist NULLS FIRST, session_id NULLS FIRST, is_present NULLS FIRST) AS rn
    FROM s
), g AS (
    SELECT *, rn - row_number() OVER (PARTITION BY lead_id, att ORDER BY rn) AS grp FROM o
), runs AS (
    SELECT lead_id, count(*) AS n, first(start_time_ist ORDER BY rn) AS run_start, last(start_time_ist ORDER BY rn) AS run_end
    FROM g WHERE att GROUP BY lead_id, grp
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY n DESC, run_start NULLS FIRST, run_end NULLS FIRST) AS k
        FROM runs) WHERE k = 1
), totals AS (
    SELECT lead_id, count(*) AS completed_sessions, count(*) FILTER (WHERE is_present = 1) AS attended_sessions
    FROM s GROUP BY lead_id
)
SELECT t.lead_id AS student_id, t.completed_sessions, t.attended_sessions,
       coalesce(b.n, 0) AS longest_attended_run, b.run_start, b.run_end
FROM totals t LEFT JOIN best b ON t.lead_id = b.lead_id
