-- Share of enrolled students not registered, per country.
WITH enrolled AS (
    SELECT DISTINCT profile_id FROM enrolments
    WHERE status = 'active' AND batch_id IS NOT NULL AND profile_id IS NOT NULL
), c AS (
    SELECT DISTINCT e.profile_id, s.country
    FROM enrolled e LEFT JOIN (SELECT * FROM profiles WHERE profile_type = 'STUDENT') s ON s.profile_id = e.profile_id
), r AS (SELECT profile_id FROM profiles WHERE profile_type = 'STUDENT' AND login_veil IS NOT NULL
    UNION
    SELECT s.profile_id FROM profiles s JOIN profiles p ON s.base_lead_id = p.base_lead_id
    WHERE s.profile_type = 'STUDENT' AND p.profile_type = 'PARENT' AND p.login_veil IS NOT NULL)
SELECT c.country, COUNT(DISTINCT c.profile_id) AS enrolled_students,
       COUNT(DISTINCT CASE WHEN r.profile_id IS NULL THEN c.profile_id END) AS unregistered_students,
       COUNT(DISTINCT CASE WHEN r.profile_id IS NULL THEN c.profile_id END) * 1.0 / COUNT(DISTINCT c.profile_id) AS unregistered_share
FROM c LEFT JOIN r ON r.profile_id = c.profile_id
GROUP BY c.country
