-- Trainers with several distinct records.
SELECT teacher_id, count(*) AS variants FROM (
    SELECT DISTINCT profile_id AS teacher_id, name, gender, joined_on FROM profiles WHERE profile_type = 'TRAINER')
GROUP BY teacher_id HAVING count(*) >= 2
