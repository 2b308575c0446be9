SELECT
    date_trunc('hour', time) AS hour_start,
    funnel_name, funnel_position,
    count(*) AS event_count,
    count(*) FILTER (is_conversion) AS conversion_count
FROM tracked
JOIN funnel_steps ON event_name = name
WHERE time IS NOT NULL
GROUP BY ALL
