SELECT
    event_id, user_id, session_id,
    name AS event_name,
    time AS event_time,
    library AS event_source,
    step AS funnel_position,
    name = 'complete_signup' AS is_conversion_event
FROM load_events
WHERE load = 'all'
