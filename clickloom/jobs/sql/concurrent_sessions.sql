WITH
hours AS (
    SELECT
        start_time,
        end_time + gap_limit AS closes,
        unnest(range(date_trunc('hour', start_time), end_time + gap_limit, INTERVAL 1 HOUR)) AS hour_start
    FROM sessions
),
levels AS (
    SELECT hour_start, instant, count(*) AS level
    FROM (SELECT DISTINCT hour_start, greatest(start_time, hour_start) AS instant FROM hours)
    JOIN hours USING (hour_start)
    WHERE start_time <= instant AND instant < closes
    GROUP BY ALL
)
FROM (
    SELECT
        hour_start,
        count(*) FILTER (start_time >= hour_start) AS started_sessions,
        count(*) AS open_sessions
    FROM hours
    GROUP BY ALL
)
JOIN (SELECT hour_start, max(level) AS peak_sessions FROM levels GROUP BY ALL) USING (hour_start)
