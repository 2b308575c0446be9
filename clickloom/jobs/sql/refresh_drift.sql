WITH
versions AS (
    SELECT 'events_fact' AS table_name, load, user_id, event_id::TEXT AS id, [session_id]::TEXT AS content
    FROM load_events
    UNION ALL
    SELECT
        'sessions_fact', load, user_id, session_id,
        (
            start_time, end_time, step_0, step_1, step_2, step_3, step_4, country, region, city, ip, referrer,
            landing_page, landing_page_query, landing_page_hash, browser, utm_source, utm_campaign,
            utm_medium, utm_term, utm_content
        )::TEXT
    FROM load_counted
    UNION ALL
    SELECT 'users_dim', load, user_id, user_id::TEXT, [step_1, step_2, step_3, step_4, registration_cnt]::TEXT
    FROM load_users
    WHERE mode = 'generated'
),
compared AS (
    SELECT table_name, id, stored.content AS stored, rebuilt.content AS rebuilt
    FROM (
        FROM versions
        WHERE load = CASE WHEN user_id IN (FROM active_users) THEN 'all' ELSE 'first' END
    ) stored
    FULL JOIN (FROM versions WHERE load = 'all') rebuilt USING (table_name, id)
)
SELECT
    table_name,
    count(id) FILTER (stored = rebuilt) AS current_rows,
    count(id) FILTER (stored <> rebuilt) AS outdated_rows,
    count(id) FILTER (stored IS NULL) AS missing_rows,
    count(id) FILTER (rebuilt IS NULL) AS superfluous_rows
FROM (VALUES ('events_fact'), ('sessions_fact'), ('users_dim')) names (table_name)
LEFT JOIN compared USING (table_name)
GROUP BY table_name
