SELECT DISTINCT
    event_id AS pageview_id,
    user_id, session_id,
    time AS pageview_time,
    library AS pageview_source,
    device_type, country, region, city, ip, referrer, landing_page, landing_page_query, landing_page_hash,
    browser, utm_source, utm_campaign, utm_medium, utm_term, utm_content, carrier, app_name, view_controller,
    screen_a11y_id, screen_a11y_label
FROM pageviews
