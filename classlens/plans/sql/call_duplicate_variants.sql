-- (student, close time) pairs with two or more distinct call rows.
SELECT student_id, call_closed_date, COUNT(*) AS variants, COUNT(DISTINCT student_grade) AS grades
FROM (SELECT DISTINCT
        "Student_Lead_Id" AS student_id,
        make_timestamp(epoch_us("ClosedDate") + 19800000000) AS call_closed_date,
        trim(replace(split_part("Description", ':', 2), 'seconds', '')) AS call_duration_seconds,
        "Lead_Grade" AS student_grade
    FROM tickets
    WHERE "CLM_Query_Type" = 'absenteeism_call' AND "Priority" = 'medium'
      AND "Status" = 'closed' AND "GeoGraphy" = 'IND' AND "Description" <> '..') c
GROUP BY student_id, call_closed_date
HAVING COUNT(*) >= 2
