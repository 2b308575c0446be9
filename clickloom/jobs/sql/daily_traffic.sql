SELECT
    start_time::DATE AS session_date,
    source AS library,
    count(*) AS session_count,
    count(DISTINCT user_id) AS user_count,
    count(*) FILTER (session_index = 1) AS first_sessions,
    sum(c.pageview_count)::BIGINT AS pageview_count,
    avg((c.pageview_count = 1)::INT) AS bounce_rate,
    avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS mean_seconds,
    sum(conversion)::BIGINT AS converting_sessions
FROM counted c
GROUP BY session_date, source
