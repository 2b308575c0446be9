SELECT
    time::DATE AS event_date,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count,
    min(time) AS first_time,
    max(time) AS last_time
FROM tracked
GROUP BY event_date
