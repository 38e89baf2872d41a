-- Sessions whose topic list is not a JSON array of string arrays.
SELECT session_id, topics FROM batch_sessions WHERE topics IS NOT NULL AND (CASE WHEN json_valid(topics) THEN try(from_json(topics, '[["VARCHAR"]]')) END) IS NULL
