SELECT
    time_bucket(INTERVAL 10 MINUTE, time) - to_minutes(back) AS period_start,
    coalesce(library, 'unknown') AS library,
    count(DISTINCT user_id) AS active_users,
    count(*) AS event_count
FROM timed, unnest([0, 10, 20]) slides (back)
GROUP BY 1, 2
