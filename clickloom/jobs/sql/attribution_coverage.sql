WITH placed AS (
    SELECT
        coalesce(e.library, 'unknown') AS library,
        e.step,
        CASE
            WHEN e.user_id IS NULL OR e.time IS NULL OR e.library IS NULL THEN 'incomplete'
            WHEN first_start IS NULL THEN 'no_sessions'
            WHEN e.time <= end_time THEN 'inside'
            WHEN e.time > end_time THEN 'look_forward'
            WHEN e.time < first_start THEN 'before_first'
            ELSE 'gap'
        END AS placement
    FROM tracked e
    LEFT JOIN sessions s
        ON s.user_id = e.user_id
        AND s.source = e.library
        AND e.time BETWEEN start_time AND end_time + gap_limit
    LEFT JOIN (SELECT user_id, source, min(time) AS first_start FROM usable_views GROUP BY ALL) f
        ON f.user_id = e.user_id
        AND f.source = e.library
)
SELECT
    library, placement,
    count(*) AS event_count,
    count(*) FILTER (step = 4) AS conversion_count,
    count(*) / sum(count(*)) OVER (PARTITION BY library) AS event_share
FROM placed
GROUP BY library, placement
