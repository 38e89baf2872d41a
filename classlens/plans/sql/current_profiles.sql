-- Newest version of every profile; a NULL version time ranks first.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY __hevo__source_modified_at DESC NULLS FIRST,
        base_lead_id NULLS FIRST, profile_type NULLS FIRST, name NULLS FIRST, gender NULLS FIRST, joined_on NULLS FIRST,
        login_veil NULLS FIRST, registered NULLS FIRST, country NULLS FIRST, absolute_grade NULLS FIRST, grade NULLS FIRST) AS rn
    FROM profiles) WHERE rn = 1
