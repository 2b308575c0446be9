SELECT
    grouping(source, device_type, country)::INT AS rolled_up,
    source AS library,
    device_type, country,
    count(*) AS session_count,
    count(DISTINCT user_id) AS user_count,
    sum(conversion)::BIGINT AS converting_sessions,
    avg(conversion) AS conversion_rate
FROM counted
GROUP BY CUBE (source, device_type, country)
HAVING count(*) > 0
