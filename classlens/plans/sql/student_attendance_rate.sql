-- Per student: sessions marked, attended and the rate.
SELECT student_id, count(DISTINCT session_id) AS sessions_marked,
       count(DISTINCT CASE WHEN is_present THEN session_id END) AS sessions_present,
       count(DISTINCT CASE WHEN is_present THEN session_id END) * 1.0 / count(DISTINCT session_id) AS attendance_rate
FROM attendance GROUP BY student_id
