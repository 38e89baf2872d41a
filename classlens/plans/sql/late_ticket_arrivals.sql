-- Tickets that arrived more than two days after closing.
WITH t AS (
    SELECT DISTINCT "Id", "Student_Lead_Id", "ClosedDate", "__hevo__ingested_at" FROM tickets
    WHERE "ClosedDate" IS NOT NULL
)
SELECT "Id", "Student_Lead_Id" AS student_id, "ClosedDate" AS closed_at,
       make_timestamp("__hevo__ingested_at" * 1000) AS arrived_at,
       ("__hevo__ingested_at" * 1000 - epoch_us("ClosedDate")) / 3600000000.0 AS lag_hours
FROM t
WHERE ("__hevo__ingested_at" * 1000 - epoch_us("ClosedDate")) / 3600000000.0 > 48
