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
SELECT
    date_trunc('week', entry_time)::DATE AS entry_week,
    step,
    count(DISTINCT user_id) FILTER (depth = step) AS user_count,
    user_count / count(DISTINCT user_id) AS reach_rate
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM runs)
GROUP BY entry_week, step
