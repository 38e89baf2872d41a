-- For every absence call, the two latest completed batch sessions among those after it.
WITH calls AS (
    SELECT DISTINCT student_id, call_closed_date FROM (SELECT DISTINCT
        "Student_Lead_Id" AS student_id,
        make_timestamp(epoch_us("ClosedDate") + 19800000000) AS call_closed_date,
        trim(replace(split_part("Description", ':', 2), 'seconds', '')) AS call_duration_seconds,
        "Lead_Grade" AS student_grade
    FROM tickets
    WHERE "CLM_Query_Type" = 'absenteeism_call' AND "Priority" = 'medium'
      AND "Status" = 'closed' AND "GeoGraphy" = 'IND' AND "Description" <> '..')
), s AS (
    SELECT lead_id, session_id, batch_id, start_time_ist, is_present
    FROM student_sessions
    WHERE session_type = 'Batch Session' AND session_status = 'completed'
), ranked AS (
    SELECT c.student_id, c.call_closed_date, s.session_id, s.batch_id, s.start_time_ist, s.is_present,
           row_number() OVER (PARTITION BY c.student_id, c.call_closed_date
                              ORDER BY s.start_time_ist DESC, s.session_id DESC NULLS LAST,
                                       s.batch_id DESC NULLS LAST, s.is_present DESC NULLS LAST) AS rn
    FROM calls c JOIN s ON s.lead_id = c.student_id AND s.start_time_ist > c.call_closed_date
)
SELECT c.student_id, c.call_closed_date,
       r1.session_id AS last1_session_id, r1.batch_id AS last1_batch_id,
       r1.start_time_ist AS last1_start_time, r1.is_present AS last1_is_present,
       r2.session_id AS last2_session_id, r2.start_time_ist AS last2_start_time, r2.is_present AS last2_is_present
FROM calls c
LEFT JOIN ranked r1 ON r1.student_id = c.student_id AND r1.call_closed_date = c.call_closed_date AND r1.rn = 1
LEFT JOIN ranked r2 ON r2.student_id = c.student_id AND r2.call_closed_date = c.call_closed_date AND r2.rn = 2
