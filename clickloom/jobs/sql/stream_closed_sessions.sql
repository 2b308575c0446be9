WITH gaps AS (
    SELECT *, time > lag(time) OVER (PARTITION BY user_id, source ORDER BY time) + gap_limit AS after_gap
    FROM usable_views
    WHERE synced_at <= time + INTERVAL 24 HOUR
)
SELECT
    user_id,
    source AS library,
    min(time) AS session_start_time,
    max(time) AS session_end_time,
    count(*) AS pageview_count
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id, source ORDER BY time) AS number
    FROM gaps
)
GROUP BY user_id, source, number
HAVING max(time + gap_limit) < (SELECT max(time) FROM gaps) - INTERVAL 48 HOUR
