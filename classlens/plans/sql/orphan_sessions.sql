-- Completed or cancelled sessions dropped from the held sessions, with the reason.
SELECT bs.session_id, bs.batch_id,
       CASE WHEN b.batch_id IS NULL THEN 'missing batch' WHEN b.name IS NULL THEN 'unnamed batch'
            WHEN b.name = 'LC-MW-TX-C001-B1111(TEST)' THEN 'test batch' END AS reason
FROM batch_sessions bs LEFT JOIN (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY __hevo__ingested_at DESC NULLS FIRST,
            name NULLS FIRST, schedule_start_date NULLS FIRST, schedule_end_date NULLS FIRST, batch_status NULLS FIRST,
            center_name NULLS FIRST, schedule_session_times NULLS FIRST, schedule_session_days NULLS FIRST,
            num_sessions NULLS FIRST, strength NULLS FIRST, capacity NULLS FIRST, grade NULLS FIRST) AS rn
        FROM batches) WHERE rn = 1) b ON bs.batch_id = b.batch_id
WHERE bs.session_status IN ('completed', 'cancelled')
  AND (b.batch_id IS NULL OR b.name IS NULL OR b.name = 'LC-MW-TX-C001-B1111(TEST)')
