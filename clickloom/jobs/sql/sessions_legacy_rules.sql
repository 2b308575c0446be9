SELECT
    user_id,
    source AS library,
    s.session_index - 1 AS session_index,
    user_id || '_' || (s.session_index - 1) AS legacy_session_id,
    start_time AS session_start_time,
    end_time AS session_end_time,
    pageview_count,
    count(*) OVER (PARTITION BY legacy_session_id) AS id_shared_by
FROM sessions s
WHERE s.session_index > 1
