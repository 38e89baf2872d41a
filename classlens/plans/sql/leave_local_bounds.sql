-- Leave bounds parsed to local time, with a usability flag.
SELECT *, coalesce(leave_start_date <= leave_end_date, false) AS usable FROM (SELECT teacher_id, status, leave_start, leave_end,
        CASE WHEN regexp_full_match(leave_start, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?')
             THEN make_timestamp(epoch_us(try_cast(CASE WHEN regexp_matches(leave_start, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN leave_start ELSE leave_start || 'Z' END AS TIMESTAMPTZ)) + 19800000000) END AS leave_start_date,
        CASE WHEN regexp_full_match(leave_end, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?')
             THEN make_timestamp(epoch_us(try_cast(CASE WHEN regexp_matches(leave_end, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN leave_end ELSE leave_end || 'Z' END AS TIMESTAMPTZ)) + 19800000000) END AS leave_end_date
    FROM trainer_leaves)
