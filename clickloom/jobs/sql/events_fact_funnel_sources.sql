SELECT
    event_id, user_id, session_id,
    name AS event_name,
    time AS event_time,
    CASE WHEN s.event_name IS NOT NULL THEN library END AS event_source,
    coalesce(s.funnel_position, 0) AS funnel_position,
    CASE WHEN name IS NOT NULL THEN coalesce(s.is_conversion, false) END AS is_conversion_event
FROM load_events
LEFT JOIN funnel_steps s ON s.event_name = name AND s.funnel_name = 'deposit'
WHERE load = 'all'
