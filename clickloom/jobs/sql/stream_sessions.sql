SELECT
    user_id,
    source AS library,
    start_time AS session_start_time,
    end_time AS session_end_time,
    event_id AS first_pageview_id,
    landing_page, pageview_count
FROM sessions
