WITH
referring AS (
    SELECT 'all_events' AS source_table, 'user_id' AS column_name, user_id AS value
    FROM tracked
    UNION ALL
    SELECT 'all_events', 'session_id', session_id
    FROM tracked
    UNION ALL
    SELECT 'pageviews', 'user_id', user_id
    FROM (SELECT DISTINCT * FROM pageviews)
    UNION ALL
    SELECT 'pageviews', 'session_id', session_id
    FROM (SELECT DISTINCT * FROM pageviews)
    UNION ALL
    SELECT 'raw_sessions', 'user_id', user_id
    FROM (SELECT DISTINCT * FROM raw_sessions)
    UNION ALL
    SELECT 'user_migrations', 'to_user_id', to_user_id
    FROM (SELECT DISTINCT * FROM user_migrations)
),
judged AS (
    SELECT
        *,
        value IS NULL AS is_null,
        CASE column_name
            WHEN 'session_id' THEN value NOT IN (SELECT session_id FROM raw_sessions)
            ELSE value NOT IN (SELECT user_id FROM raw_users)
        END AS is_orphan
    FROM referring
)
SELECT
    source_table, column_name,
    count(is_null) AS row_count,
    count(*) FILTER (is_null) AS null_rows,
    count(value) FILTER (is_orphan) AS orphan_rows,
    count(DISTINCT value) FILTER (is_orphan) AS orphan_keys
FROM (
    VALUES
        ('all_events', 'user_id'),
        ('all_events', 'session_id'),
        ('pageviews', 'user_id'),
        ('pageviews', 'session_id'),
        ('raw_sessions', 'user_id'),
        ('user_migrations', 'to_user_id')
) checked (source_table, column_name)
LEFT JOIN judged USING (source_table, column_name)
GROUP BY ALL
