-- Every module version's topics with their position.
SELECT module_id, status, modified_at, CAST(generate_subscripts(p, 1) AS INTEGER) AS position, unnest(p) AS topic_id
FROM (SELECT id AS module_id, status, modified_at,
             CASE WHEN json_valid(child_ids) THEN try(from_json(child_ids, '["VARCHAR"]')) END AS p
      FROM lms_catalog WHERE kind = 'module') WHERE p IS NOT NULL
