-- Newest active version of every topic.
SELECT id AS topic_id, module_id, name AS topic_name, grade AS topic_grade, modified_at FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_at DESC NULLS FIRST, module_id NULLS FIRST,
            name NULLS FIRST, grade NULLS FIRST, batch_type NULLS FIRST, child_ids NULLS FIRST) AS rn
        FROM lms_catalog WHERE kind = 'topic' AND status = 'active') WHERE rn = 1
