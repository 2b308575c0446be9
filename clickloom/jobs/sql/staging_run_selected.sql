WITH first_sessions AS (FROM load_counted WHERE load = 'first'),
stored AS (
    SELECT 'events_fact' AS table_name, user_id, (step = 4)::INT AS converted
    FROM tracked
    UNION ALL
    SELECT 'sessions_fact', user_id, conversion
    FROM first_sessions
    UNION ALL
    SELECT 'users_dim', user_id, coalesce(sum(conversion), 0)
    FROM raw_users
    LEFT JOIN first_sessions USING (user_id)
    WHERE identity <> 'null'
    GROUP BY user_id
)
SELECT
    table_name, last_run,
    count(converted) AS row_count,
    count(DISTINCT user_id) AS user_count,
    coalesce(sum(converted), 0)::BIGINT AS conversions
FROM (VALUES ('events_fact', 2), ('sessions_fact', 1), ('users_dim', 2)) names (table_name, last_run)
LEFT JOIN stored USING (table_name)
GROUP BY ALL
