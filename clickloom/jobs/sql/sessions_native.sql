SELECT
    session_id, user_id, session_index,
    time AS session_start_time,
    end_time AS session_end_time,
    end_time + CASE
        WHEN library = 'web' THEN INTERVAL 30 MINUTE
        ELSE INTERVAL 5 MINUTE
    END AS session_look_forward,
    library AS session_source
FROM load_native
WHERE load = 'all'
