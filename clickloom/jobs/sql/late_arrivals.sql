WITH lags AS (
    SELECT source_table, coalesce(library, 'unknown') AS library, epoch_us(synced_at) - epoch_us(time) AS lag
    FROM (
        SELECT 'all_events' AS source_table, event_id, library, time, synced_at
        FROM all_events
        UNION
        SELECT 'pageviews', event_id, library, time, synced_at
        FROM pageviews
        UNION
        SELECT 'raw_sessions', session_id, library, time, synced_at
        FROM raw_sessions
    )
    WHERE time IS NOT NULL
)
SELECT
    source_table, library,
    count(*) AS row_count,
    count(*) FILTER (lag < 0) AS early_rows,
    count(*) FILTER (lag > 2 * 3600e6) AS over_2_hours,
    count(*) FILTER (lag > 24 * 3600e6) AS over_1_day,
    count(*) FILTER (lag > 168 * 3600e6) AS over_7_days,
    max(lag) AS max_lag_micros,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_micros
FROM lags
GROUP BY source_table, library
