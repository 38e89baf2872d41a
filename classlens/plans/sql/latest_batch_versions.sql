-- Newest version of every batch; a NULL version time ranks first.
SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY __hevo__ingested_at DESC NULLS FIRST,
            name NULLS FIRST, schedule_start_date NULLS FIRST, schedule_end_date NULLS FIRST, batch_status NULLS FIRST,
            center_name NULLS FIRST, schedule_session_times NULLS FIRST, schedule_session_days NULLS FIRST,
            num_sessions NULLS FIRST, strength NULLS FIRST, capacity NULLS FIRST, grade NULLS FIRST) AS rn
        FROM batches) WHERE rn = 1
