WITH leading_up AS (
    FROM counted
    QUALIFY sum(conversion) OVER (PARTITION BY user_id ORDER BY start_time, event_id) - conversion = 0
)
SELECT
    user_id,
    count(*) AS sessions_needed,
    sum(pageview_count)::BIGINT AS pageviews_needed,
    count(DISTINCT source) AS libraries_used,
    min(start_time) AS first_start,
    min(conversion_time) AS conversion_time
FROM leading_up
GROUP BY user_id
HAVING max(conversion) = 1
