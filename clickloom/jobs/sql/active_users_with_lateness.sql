WITH
marks AS (
    SELECT
        lateness_hours,
        (SELECT max(time) FROM tracked WHERE synced_at < '2024-03-25') - to_hours(lateness_hours) AS watermark
    FROM (VALUES (0), (1), (24), (72), (168)) allowances (lateness_hours)
),
users AS (
    SELECT
        lateness_hours, user_id,
        coalesce(bool_or(time > watermark), false) AS is_active,
        count(*) AS event_count,
        bool_or(synced_at >= '2024-03-25') AS has_new_rows
    FROM marks
    JOIN tracked ON user_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    lateness_hours, watermark,
    count(*) FILTER (is_active) AS active_users,
    coalesce(sum(event_count) FILTER (is_active), 0)::BIGINT AS history_events,
    count(*) FILTER (has_new_rows AND NOT is_active) AS missed_users
FROM marks
LEFT JOIN users USING (lateness_hours)
GROUP BY ALL
