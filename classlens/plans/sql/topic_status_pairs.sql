-- Every session's topic list as ordered topic and status rows.
SELECT session_id, CAST(generate_subscripts(p, 1) AS INTEGER) AS position,
       unnest(p)[1] AS topic_id, coalesce(unnest(p)[2], '') AS topic_status
FROM (SELECT session_id, CASE WHEN json_valid(topics) THEN try(from_json(topics, '[["VARCHAR"]]')) END AS p FROM batch_sessions) WHERE p IS NOT NULL
