-- Worksheets marked more than once for one student and target.
SELECT profile_id, is_module_flag, generic_id, count(*) AS marks, min(created_on) AS first_created,
       max(created_on) AS last_created
FROM scores GROUP BY 1, 2, 3 HAVING count(*) >= 2
