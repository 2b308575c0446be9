WITH stored AS (
    FROM (
        SELECT 'events_fact' AS table_name, load, user_id, (step = 4)::INT AS converted
        FROM load_events
        UNION ALL
        SELECT 'sessions_fact', load, user_id, conversion
        FROM load_counted
        UNION ALL
        SELECT 'users_dim', load, user_id, registration_cnt
        FROM load_users
        WHERE mode = 'generated'
    )
    WHERE load = CASE WHEN user_id IN (FROM active_users) THEN 'all' ELSE 'first' END
)
SELECT
    table_name,
    count(load) AS row_count,
    count(DISTINCT user_id) AS user_count,
    coalesce(sum(converted), 0)::BIGINT AS conversions
FROM (VALUES ('events_fact'), ('sessions_fact'), ('users_dim')) names (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
