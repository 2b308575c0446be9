WITH versions AS (
    SELECT 'all_events' AS source_table, count(*) AS copies, t.user_id IS NULL OR t.time IS NULL AS rejected
    FROM all_events t
    GROUP BY t, rejected
    UNION ALL
    SELECT 'pageviews', count(*), t.user_id IS NULL OR t.time IS NULL AS rejected
    FROM pageviews t
    GROUP BY t, rejected
    UNION ALL
    SELECT 'raw_sessions', count(*), t.user_id IS NULL OR t.time IS NULL AS rejected
    FROM raw_sessions t
    GROUP BY t, rejected
    UNION ALL
    SELECT 'raw_users', count(*), t.user_id IS NULL AS rejected
    FROM raw_users t
    GROUP BY t, rejected
    UNION ALL
    SELECT 'user_migrations', count(*), from_user_id IS NULL OR to_user_id IS NULL AS rejected
    FROM user_migrations t
    GROUP BY t, rejected
)
SELECT
    source_table,
    coalesce(sum(copies), 0)::BIGINT AS rows_read,
    coalesce(sum(copies - 1), 0)::BIGINT AS repeats_dropped,
    count(*) FILTER (rejected) AS rows_rejected,
    count(*) FILTER (NOT rejected) AS rows_written
FROM unnest(['all_events', 'pageviews', 'raw_sessions', 'raw_users', 'user_migrations']) names (source_table)
LEFT JOIN versions USING (source_table)
GROUP BY source_table
