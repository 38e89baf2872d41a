-- Planned topic positions in active modules and module positions in active courses.
WITH te AS (
    SELECT module_id, grade, module_name, module_status, modified_at, unnest(p) AS topic_id,
           generate_subscripts(p, 1) AS pos
    FROM (SELECT id AS module_id, grade, name AS module_name, status AS module_status, modified_at,
                 CASE WHEN json_valid(child_ids) THEN try(from_json(child_ids, '["VARCHAR"]')) END AS p
          FROM lms_catalog WHERE kind = 'module' AND status = 'active') WHERE p IS NOT NULL
), ts AS (
    SELECT *, row_number() OVER (PARTITION BY module_id ORDER BY pos, modified_at NULLS FIRST, topic_id NULLS FIRST,
                                 module_name NULLS FIRST, grade NULLS FIRST) AS topic_seq
    FROM te
), ce AS (
    SELECT grade, code, batch_type, unnest(p) AS module_id, generate_subscripts(p, 1) AS q
    FROM (SELECT grade, id AS code, batch_type,
                 CASE WHEN json_valid(child_ids) THEN try(from_json(child_ids, '["VARCHAR"]')) END AS p
          FROM lms_catalog WHERE kind = 'course' AND status = 'active') WHERE p IS NOT NULL
), ms AS (
    SELECT module_id, trim(lower(code)) AS course_code,
           row_number() OVER (PARTITION BY grade, code, batch_type ORDER BY q, module_id NULLS FIRST) AS module_seq
    FROM ce
)
SELECT ts.module_id, ts.grade, ts.module_name, ts.module_status, ts.topic_id, ts.topic_seq, ms.course_code, ms.module_seq
FROM ts LEFT JOIN ms ON ts.module_id = ms.module_id
