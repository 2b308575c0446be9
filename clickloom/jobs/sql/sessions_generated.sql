SELECT
    session_id, user_id,
    source AS session_source,
    session_index,
    start_time AS session_start_time,
    end_time AS session_end_time,
    end_time + gap_limit AS session_look_forward,
    pageview_count,
    event_id AS first_pageview_id
FROM sessions
