-- Students who logged in, or whose family has a logged-in parent.
SELECT profile_id FROM profiles WHERE profile_type = 'STUDENT' AND login_veil IS NOT NULL
    UNION
    SELECT s.profile_id FROM profiles s JOIN profiles p ON s.base_lead_id = p.base_lead_id
    WHERE s.profile_type = 'STUDENT' AND p.profile_type = 'PARENT' AND p.login_veil IS NOT NULL
