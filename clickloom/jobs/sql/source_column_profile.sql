WITH cells AS (
    SELECT 'all_events' AS table_name, *
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM all_events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'pageviews', *
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM pageviews) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_sessions', *
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM raw_sessions) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_users', *
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM raw_users) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'user_migrations', *
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM user_migrations) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
frequencies AS (SELECT *, count(*) AS times FROM cells GROUP BY ALL),
declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('all_events', 'pageviews', 'raw_sessions', 'raw_users', 'user_migrations')
)
SELECT
    table_name AS source_table,
    column_name,
    coalesce(sum(times), 0)::BIGINT AS row_count,
    coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(max(times) FILTER (value IS NOT NULL), 0) AS top_count,
    first(value ORDER BY times DESC, value) FILTER (is_text AND value IS NOT NULL) AS top_value,
    max(strlen(value)) FILTER (is_text) AS max_bytes,
    CASE
        WHEN is_text THEN coalesce(sum(times) FILTER (lower(trim(value, ' ')) IN ('', 'null')), 0)::BIGINT
    END AS placeholder_count
FROM declared
LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
