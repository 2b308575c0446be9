SELECT
    c.event_id, c.user_id,
    count(channel) AS touch_count,
    first(channel ORDER BY start_time, s.event_id) AS first_channel,
    last(channel ORDER BY start_time, s.event_id) AS last_channel,
    last(channel ORDER BY start_time, s.event_id) FILTER (channel <> '(none)') AS last_tagged_channel
FROM timed c
LEFT JOIN sessions s ON s.user_id = c.user_id AND start_time BETWEEN c.time - INTERVAL 720 HOUR AND c.time
WHERE step = 4
GROUP BY c.event_id, c.user_id
