-- Attendance marks of sessions missing from the session table.
SELECT a.session_id, count(*) AS marks, count(DISTINCT a.student_id) AS students
FROM attendance a WHERE a.session_id NOT IN (SELECT session_id FROM batch_sessions WHERE session_id IS NOT NULL)
GROUP BY a.session_id
