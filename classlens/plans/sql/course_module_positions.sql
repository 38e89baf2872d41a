-- Every course row's modules with position and normalised code.
SELECT code, trim(lower(code)) AS course_code, grade, batch_type, status,
       CAST(generate_subscripts(p, 1) AS INTEGER) AS position, unnest(p) AS module_id
FROM (SELECT id AS code, grade, batch_type, status,
             CASE WHEN json_valid(child_ids) THEN try(from_json(child_ids, '["VARCHAR"]')) END AS p
      FROM lms_catalog WHERE kind = 'course') WHERE p IS NOT NULL
