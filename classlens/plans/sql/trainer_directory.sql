-- Distinct trainer records.
SELECT DISTINCT profile_id AS teacher_id, name AS trainer_name, gender AS trainer_gender, joined_on AS trainer_joined_on
FROM profiles WHERE profile_type = 'TRAINER'
