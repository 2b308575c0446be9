WITH
counts AS (
    SELECT name AS event_name, time::DATE AS event_date, count(*) AS n
    FROM tracked
    WHERE name IS NOT NULL AND time IS NOT NULL
    GROUP BY ALL
),
histories AS (
    SELECT
        event_name, event_date,
        coalesce(n, 0) AS event_count,
        list(coalesce(n, 0)) OVER (
            PARTITION BY event_name
            ORDER BY event_date
            ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING
        ) AS history
    FROM (
        FROM
            (SELECT DISTINCT event_name FROM counts),
            (
                SELECT unnest(
                    generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)
                )::DATE AS event_date
                FROM counts
            )
    )
    LEFT JOIN counts USING (event_name, event_date)
),
baselines AS (SELECT *, list_median(history)::BIGINT AS baseline FROM histories WHERE len(history) = 15)
SELECT
    event_name, event_date, event_count, baseline,
    list_median([abs(n - baseline) FOR n IN history])::BIGINT AS spread,
    CASE WHEN event_count > baseline THEN 'up' ELSE 'down' END AS direction
FROM baselines
WHERE abs(event_count - baseline) > greatest(5 * spread, 10)
