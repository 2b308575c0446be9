-- The state of the stored tables is, for each user, the run whose view of the sources they hold.
WITH RECURSIVE
states AS (
    SELECT DISTINCT user_id, TIMESTAMP '2024-03-25' AS run, run AS rebuilt, NULL::TIMESTAMP AS watermark
    FROM (SELECT user_id FROM all_events UNION SELECT user_id FROM pageviews UNION SELECT NULL)
    UNION ALL (
        WITH
        next_run AS (
            SELECT max(run) + INTERVAL 1 DAY AS run, max(time) AS watermark
            FROM states s
            LEFT JOIN tracked e ON e.user_id IS NOT DISTINCT FROM s.user_id AND synced_at < rebuilt
        ),
        active AS (SELECT user_id FROM timed JOIN next_run ON synced_at < run AND time > watermark)
        SELECT user_id, n.run, CASE WHEN user_id IN (FROM active) THEN n.run ELSE rebuilt END, n.watermark
        FROM states
        JOIN next_run n ON n.run <= '2024-04-02'
    )
),
stored_events AS (
    SELECT run, count(*) AS events_stored
    FROM states s
    JOIN tracked e ON e.user_id IS NOT DISTINCT FROM s.user_id AND synced_at < rebuilt
    GROUP BY run
),
stored_starts AS (
    SELECT run
    FROM states
    JOIN usable_views USING (user_id)
    WHERE synced_at < rebuilt
    QUALIFY (time <= lag(time) OVER (PARTITION BY run, user_id, source ORDER BY time) + gap_limit) IS NOT TRUE
)
SELECT
    run::DATE AS run_date,
    watermark,
    count(*) FILTER (rebuilt = run) AS active_users,
    coalesce(max(events_stored), 0) AS events_stored,
    coalesce(max(sessions_stored), 0) AS sessions_stored
FROM states
LEFT JOIN stored_events USING (run)
LEFT JOIN (SELECT run, count(*) AS sessions_stored FROM stored_starts GROUP BY run) USING (run)
WHERE run > '2024-03-25'
GROUP BY run, watermark
