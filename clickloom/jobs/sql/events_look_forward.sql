SELECT
    e.event_id, e.user_id,
    e.name AS event_name,
    e.time AS event_time,
    s.session_id,
    e.time > end_time AS after_last_pageview
FROM tracked e
LEFT JOIN sessions s
    ON s.user_id = e.user_id
    AND s.source = e.library
    AND e.time BETWEEN start_time AND end_time + gap_limit
