WITH newest AS (
    SELECT 'all_events' AS source_table, max(time) AS newest_time
    FROM all_events
    UNION ALL
    SELECT 'pageviews', max(time)
    FROM pageviews
    UNION ALL
    SELECT 'raw_sessions', max(time)
    FROM raw_sessions
    UNION ALL
    SELECT 'raw_users', max(last_modified)
    FROM raw_users
    UNION ALL
    SELECT 'user_migrations', max(time)
    FROM user_migrations
)
SELECT
    *,
    floor((epoch_us(TIMESTAMP '2024-04-01 12:00:00') - epoch_us(newest_time)) / 1e6)::BIGINT AS age_seconds,
    CASE WHEN newest_time >= TIMESTAMP '2024-03-31 12:00:00' THEN 'pass' ELSE 'warn' END AS status
FROM newest
