-- Per local day: completed batch sessions and distinct students present and absent.
SELECT CAST(start_time_ist AS DATE) AS day, count(DISTINCT session_id) AS sessions,
       count(DISTINCT CASE WHEN is_present = 1 THEN lead_id END) AS students_present,
       count(DISTINCT CASE WHEN is_present = 0 THEN lead_id END) AS students_absent
FROM student_sessions
WHERE session_type = 'Batch Session' AND session_status = 'completed'
GROUP BY 1
