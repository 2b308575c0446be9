WITH depths AS (
    SELECT
        user_id,
        [step_1, step_2, step_3, step_4] AS counts,
        CASE
            WHEN step_4 > 0 THEN 4
            WHEN step_3 > 0 THEN 3
            WHEN step_2 > 0 THEN 2
            WHEN step_1 > 0 THEN 1
            ELSE 0
        END AS depth
    FROM counted
)
SELECT
    step,
    count(*) FILTER (counts[step] > 0) AS sessions_with_step,
    count(*) FILTER (depth >= step) AS sessions_reached,
    count(*) FILTER (depth = step) AS sessions_stopped,
    count(DISTINCT user_id) FILTER (depth >= step) AS users_reached,
    sessions_reached / nullif(count(*) FILTER (depth >= step - 1), 0) AS continue_rate
FROM unnest([1, 2, 3, 4]) steps (step)
LEFT JOIN depths ON true
GROUP BY step
