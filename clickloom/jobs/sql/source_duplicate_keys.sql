FROM (
    SELECT
        'pageviews' AS source_table,
        event_id AS key_value,
        count(*) AS row_count,
        count(DISTINCT t) AS version_count
    FROM pageviews t
    GROUP BY event_id
    UNION ALL
    SELECT 'raw_sessions', session_id, count(*), count(DISTINCT t)
    FROM raw_sessions t
    GROUP BY session_id
    UNION ALL
    SELECT 'raw_users', user_id, count(*), count(DISTINCT t)
    FROM raw_users t
    GROUP BY user_id
    UNION ALL
    SELECT 'user_migrations', to_user_id, count(*), count(DISTINCT t)
    FROM user_migrations t
    GROUP BY to_user_id
)
WHERE key_value IS NOT NULL AND row_count > 1
