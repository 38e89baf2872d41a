-- Published, active worksheet assessments with the latest module name.
SELECT a.assessment_id, a.module_id, 'ASSESSMENT' AS test_type, a.assessment_category_type, a.assessment_category_id,
           a.assessment_topic, a.assessment_category_view_status, m.module_name, m.grade,
           concat(a.assessment_category_view_status, '-', a.assessment_category_type) AS available_assessment_type
    FROM assessments a LEFT JOIN (SELECT id AS module_id, name AS module_name, grade, status, child_ids, modified_at FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_at DESC NULLS FIRST, module_id NULLS FIRST,
            name NULLS FIRST, grade NULLS FIRST, batch_type NULLS FIRST, status NULLS FIRST, child_ids NULLS FIRST) AS rn
        FROM lms_catalog WHERE kind = 'module') WHERE rn = 1) m ON a.module_id = m.module_id
    WHERE a.assessment_publishstatus = 'true' AND a.assessment_status = 'true' AND a.assessment_type = 'WORKSHEET'
