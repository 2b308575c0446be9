WITH
tested AS (
    SELECT 'pageviews' AS source_table, 'event_id' AS column_name, event_id AS value
    FROM pageviews
    UNION ALL
    SELECT 'raw_sessions', 'session_id', session_id
    FROM raw_sessions
    UNION ALL
    SELECT 'raw_users', 'user_id', user_id
    FROM raw_users
    UNION ALL
    SELECT 'user_migrations', 'to_user_id', to_user_id
    FROM user_migrations
    UNION ALL
    SELECT 'user_migrations', 'from_user_id', from_user_id
    FROM user_migrations
),
tests AS (
    SELECT *, unnest(['not_null', 'unique']) AS test_name
    FROM (
        VALUES
            ('pageviews', 'event_id'),
            ('raw_sessions', 'session_id'),
            ('raw_users', 'user_id'),
            ('user_migrations', 'to_user_id')
    ) keys (source_table, column_name)
    UNION ALL
    SELECT 'user_migrations', 'from_user_id', 'not_null'
)
SELECT
    source_table, column_name, test_name,
    coalesce(sum(copies), 0)::BIGINT AS rows_checked,
    CASE test_name
        WHEN 'unique' THEN count(value) FILTER (copies > 1)
        ELSE coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT
    END AS failures,
    failures = 0 AS passed
FROM tests
LEFT JOIN (SELECT *, count(*) AS copies FROM tested GROUP BY ALL) USING (source_table, column_name)
GROUP BY source_table, column_name, test_name
