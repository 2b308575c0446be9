WITH
gaps AS (
    SELECT
        user_id, source, time,
        epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY user_id, source ORDER BY time)) AS gap
    FROM usable_views
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > gap_minutes * 60e6) OVER (
            PARTITION BY user_id, source, gap_minutes
            ORDER BY time
        ) AS breaks
    FROM gaps, unnest([1, 5, 10, 15, 30, 60, 120]) limits (gap_minutes)
),
swept AS (
    SELECT
        user_id, source, gap_minutes, breaks,
        count(*) AS views,
        (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS length
    FROM numbered
    GROUP BY ALL
)
SELECT
    source AS library,
    gap_minutes,
    count(*) AS session_count,
    count(*) FILTER (views = 1) AS single_page_sessions,
    max(views) AS longest_pageviews,
    avg(length) AS mean_seconds
FROM swept
GROUP BY ALL
