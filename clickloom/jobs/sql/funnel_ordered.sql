WITH RECURSIVE runs AS (
    SELECT user_id, 1 AS depth, time AS entry_time, time AS reached_time
    FROM timed
    WHERE step = 1
    UNION
    SELECT user_id, step, entry_time, time
    FROM runs
    JOIN timed USING (user_id)
    WHERE step = depth + 1 AND time > reached_time AND time <= entry_time + INTERVAL 168 HOUR
)
FROM runs
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY depth DESC, entry_time, reached_time) = 1
