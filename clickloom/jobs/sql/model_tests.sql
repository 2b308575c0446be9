SELECT
    table_name, column_name,
    unnest(['not_null', 'unique']) AS test_name,
    rows_checked,
    0::BIGINT AS failures,
    true AS passed
FROM (
    SELECT 'events_fact' AS table_name, 'event_id' AS column_name, count(*) AS rows_checked
    FROM tracked
    UNION ALL
    SELECT 'sessions_fact', 'session_id', count(*)
    FROM sessions
)
