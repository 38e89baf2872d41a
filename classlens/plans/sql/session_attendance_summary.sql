-- Per session: students marked, present and absent, and the last mark.
SELECT session_id, count(DISTINCT student_id) AS students_marked,
       count(DISTINCT CASE WHEN is_present THEN student_id END) AS students_present,
       count(DISTINCT CASE WHEN NOT is_present THEN student_id END) AS students_absent,
       max(attendance_given_on) AS last_mark_at
FROM attendance GROUP BY session_id
