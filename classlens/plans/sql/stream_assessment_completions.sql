-- Per assessment key: distinct students and attempts.
SELECT assessment_id, count(DISTINCT user_id) AS students, count(*) AS attempts
FROM (SELECT CASE WHEN test_type = 'IN-CLASS' THEN pre_defined_room_id ELSE assessment_id END AS assessment_id, user_id
      FROM assessment_attempts)
WHERE assessment_id IS NOT NULL
GROUP BY assessment_id
