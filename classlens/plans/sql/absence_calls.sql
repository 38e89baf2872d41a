-- Distinct qualifying absence calls; local time is the instant plus 5 h 30 min.
SELECT DISTINCT
        "Student_Lead_Id" AS student_id,
        make_timestamp(epoch_us("ClosedDate") + 19800000000) AS call_closed_date,
        trim(replace(split_part("Description", ':', 2), 'seconds', '')) AS call_duration_seconds,
        "Lead_Grade" AS student_grade
    FROM tickets
    WHERE "CLM_Query_Type" = 'absenteeism_call' AND "Priority" = 'medium'
      AND "Status" = 'closed' AND "GeoGraphy" = 'IND' AND "Description" <> '..'
