SELECT
    e.event_id,
    step AS funnel_position,
    v.event_id AS pageview_id,
    landing_page, view_controller,
    epoch_us(e.time) - epoch_us(v.time) AS delay_micros
FROM tracked e
JOIN usable_views v
    ON v.user_id = e.user_id
    AND v.library = e.library
    AND e.time BETWEEN v.time AND v.time + gap_limit
WHERE step > 0
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY v.time DESC, v.event_id DESC) = 1
