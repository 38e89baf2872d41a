-- Newest version of every module, any status.
SELECT id AS module_id, name AS module_name, grade, status, child_ids, modified_at FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_at DESC NULLS FIRST, module_id NULLS FIRST,
            name NULLS FIRST, grade NULLS FIRST, batch_type NULLS FIRST, status NULLS FIRST, child_ids NULLS FIRST) AS rn
        FROM lms_catalog WHERE kind = 'module') WHERE rn = 1
