SELECT
    name AS event_name,
    event_id, user_id, session_id,
    time AS event_time,
    library AS event_source,
    step AS funnel_position,
    step = 4 AS is_conversion_event,
    offer_code, form_name, invalid_fields
FROM event_tables
