WITH active AS (
    SELECT user_id
    FROM timed
    WHERE time > (SELECT max(start_time) FROM load_sessions WHERE load = 'first')
)
SELECT
    session_id, user_id,
    start_time AS session_start_time,
    end_time AS session_end_time,
    step_1, step_2, step_3, step_4, conversion
FROM load_counted
WHERE load = CASE WHEN user_id IN (FROM active) THEN 'all' ELSE 'first' END
