-- Per batch: planned against delivered sessions.
SELECT b.batch_id, b.name, b.num_sessions,
       count(s.session_id) FILTER (WHERE s.session_status = 'completed') AS sessions_completed,
       count(s.session_id) FILTER (WHERE s.session_status = 'cancelled') AS sessions_cancelled,
       count(s.session_id) FILTER (WHERE s.session_status = 'scheduled') AS sessions_scheduled,
       min(make_timestamp(epoch_us(s.start_time) + 19800000000)) AS first_start_local, max(make_timestamp(epoch_us(s.start_time) + 19800000000)) AS last_start_local,
       CASE WHEN b.num_sessions <> 0 THEN count(s.session_id) FILTER (WHERE s.session_status = 'completed') * 1.0 / b.num_sessions END AS delivery_ratio
FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY __hevo__ingested_at DESC NULLS FIRST,
            name NULLS FIRST, schedule_start_date NULLS FIRST, schedule_end_date NULLS FIRST, batch_status NULLS FIRST,
            center_name NULLS FIRST, schedule_session_times NULLS FIRST, schedule_session_days NULLS FIRST,
            num_sessions NULLS FIRST, strength NULLS FIRST, capacity NULLS FIRST, grade NULLS FIRST) AS rn
        FROM batches) WHERE rn = 1) b LEFT JOIN batch_sessions s ON s.batch_id = b.batch_id
GROUP BY b.batch_id, b.name, b.num_sessions
