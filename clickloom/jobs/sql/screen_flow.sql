WITH moves AS (
    SELECT
        source,
        view_controller AS from_screen,
        lead(view_controller) OVER screens AS to_screen,
        epoch_us(lead(time) OVER screens) - epoch_us(time) AS stay
    FROM session_views
    WHERE view_controller IS NOT NULL
    WINDOW screens AS (PARTITION BY session_id ORDER BY time, event_id)
)
SELECT
    source AS library,
    from_screen, to_screen,
    count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source, from_screen) AS move_share,
    avg(stay) / 1e6 AS mean_seconds
FROM moves
GROUP BY source, from_screen, to_screen
