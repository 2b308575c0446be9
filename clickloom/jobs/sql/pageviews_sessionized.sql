SELECT
    event_id AS pageview_id,
    user_id,
    native_id AS native_session_id,
    session_id, session_index,
    library AS pageview_source,
    time AS pageview_time,
    epoch_us(time) - epoch_us(previous_time) AS gap_micros,
    opens AS session_start_flag,
    first(time) OVER backwards AS session_end_time,
    floor(epoch_us(session_end_time) / 1e6)::BIGINT AS session_end_epoch,
    session_end_time + gap_limit AS session_look_forward,
    first(event_id) OVER backwards AS last_pageview_id
FROM session_views
WINDOW backwards AS (PARTITION BY session_id ORDER BY time DESC, event_id DESC)
