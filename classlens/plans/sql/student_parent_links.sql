-- Student and logged-in parent pairs of one family.
SELECT DISTINCT s.profile_id AS student_id, p.profile_id AS parent_id, s.base_lead_id
FROM profiles s JOIN profiles p ON s.base_lead_id = p.base_lead_id
WHERE s.profile_type = 'STUDENT' AND p.profile_type = 'PARENT' AND p.login_veil IS NOT NULL
