-- Per topic: marked worksheets, students, mean and best score.
SELECT topic_id, count(*) AS score_rows, count(DISTINCT student_id) AS students,
       avg(worksheet_score) AS mean_score, max(worksheet_score) AS max_score
FROM (SELECT id AS score_id, make_timestamp(epoch_us(created_on) + 19800000000) AS created_time_ist,
        CASE WHEN is_module_flag = '1' THEN generic_id END AS module_id,
        CASE WHEN is_module_flag = '0' THEN generic_id END AS topic_id,
        profile_id AS student_id, score, total_marks, worksheet_id,
        CASE WHEN total_marks IS NULL OR score IS NULL OR total_marks = 0 THEN NULL
             WHEN (score >= 0) = (total_marks > 0)
             THEN (200 * abs(CAST(score * 100 AS BIGINT)) + abs(CAST(total_marks * 100 AS BIGINT))) // (2 * abs(CAST(total_marks * 100 AS BIGINT)))
             ELSE -((200 * abs(CAST(score * 100 AS BIGINT)) + abs(CAST(total_marks * 100 AS BIGINT))) // (2 * abs(CAST(total_marks * 100 AS BIGINT))))
        END AS worksheet_score
    FROM scores) WHERE topic_id IS NOT NULL GROUP BY topic_id
