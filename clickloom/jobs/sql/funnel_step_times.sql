WITH RECURSIVE chains AS (
    SELECT user_id, 1 AS to_step, min(time) AS reached, NULL::BIGINT AS wait
    FROM timed
    WHERE step = 1
    GROUP BY user_id
    UNION ALL
    SELECT user_id, step, min(time), epoch_us(min(time)) - epoch_us(reached)
    FROM chains
    JOIN timed USING (user_id)
    WHERE step = to_step + 1 AND time > reached
    GROUP BY user_id, step, reached
)
SELECT
    to_step,
    count(*) AS user_count,
    avg(wait) AS mean_micros,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_micros,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_micros,
    max(wait) AS max_micros
FROM chains
WHERE to_step > 1
GROUP BY to_step
