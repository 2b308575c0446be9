SELECT
    user_id,
    count(*) FILTER (time > (SELECT max(time) FROM tracked WHERE synced_at < '2024-03-25')) AS new_events,
    count(*) AS history_events
FROM tracked
WHERE user_id IN (FROM active_users)
GROUP BY user_id
