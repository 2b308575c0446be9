WITH active AS (
    SELECT user_id
    FROM timed
    WHERE time > (SELECT max(time) FROM load_native WHERE load = 'first')
)
SELECT
    session_id, user_id, session_index,
    time AS session_start_time,
    end_time AS session_end_time,
    step_4 AS conversion_cnt,
    conversion
FROM load_native
WHERE load = CASE WHEN user_id IN (FROM active) THEN 'all' ELSE 'first' END
