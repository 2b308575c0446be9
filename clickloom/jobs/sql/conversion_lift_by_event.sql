WITH
users AS (SELECT user_id, min(time) FILTER (step = 4) AS converted_at FROM timed GROUP BY user_id),
names AS (
    SELECT
        name AS event_name,
        count(DISTINCT user_id) AS user_count,
        count(DISTINCT user_id) FILTER (converted_at IS NOT NULL) AS converted_users
    FROM timed
    JOIN users USING (user_id)
    WHERE name IS NOT NULL AND (converted_at IS NULL OR time < converted_at)
    GROUP BY name
)
SELECT
    names.*,
    converted_users / user_count AS conversion_rate,
    (all_converted - converted_users) / nullif(all_users - user_count, 0) AS other_rate,
    conversion_rate / nullif(other_rate, 0) AS lift
FROM names, (SELECT count(*) AS all_users, count(converted_at) AS all_converted FROM users)
