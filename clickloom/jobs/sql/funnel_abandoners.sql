SELECT
    user_id, identity, email,
    max(step) AS furthest_step,
    count(*) FILTER (step = 2) AS attempts,
    max(time) FILTER (step BETWEEN 1 AND 3) AS last_step_time
FROM raw_users u
JOIN tracked USING (user_id)
WHERE identity <> 'null'
    AND NOT EXISTS (
        FROM raw_users same
        JOIN tracked e USING (user_id)
        WHERE same.identity = u.identity AND e.step = 4
    )
GROUP BY user_id, identity, email
HAVING bool_or(step IN (2, 3))
