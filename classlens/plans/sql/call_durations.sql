-- Every ticket once with local close time and the parsed duration.
WITH t AS (
    SELECT DISTINCT "Id", "Student_Lead_Id", "ClosedDate", "Description" FROM tickets
), d AS (
    SELECT "Id", "Student_Lead_Id" AS student_id,
           make_timestamp(epoch_us("ClosedDate") + 19800000000) AS closed_local,
           trim(replace(split_part("Description", ':', 2), 'seconds', '')) AS duration_text
    FROM t
)
SELECT "Id", student_id, closed_local, duration_text,
       CASE WHEN regexp_full_match(duration_text, '[0-9]{1,9}') THEN CAST(duration_text AS BIGINT) END
           AS duration_seconds
FROM d
