WITH active_days AS (
    SELECT DISTINCT user_id, time::DATE AS day, min(time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM timed
)
SELECT
    activity_date,
    count(DISTINCT user_id) FILTER (day = activity_date) AS daily_users,
    count(DISTINCT user_id) FILTER (day > activity_date - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    count(DISTINCT user_id) FILTER (first_day = activity_date) AS new_users,
    daily_users / nullif(monthly_users, 0) AS stickiness
FROM (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date
    FROM active_days
)
LEFT JOIN active_days ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
