SELECT
    session_id, user_id, session_index,
    time AS session_start_time,
    end_time AS session_end_time,
    end_time + CASE
        WHEN library = 'web' THEN INTERVAL 30 MINUTE
        ELSE INTERVAL 5 MINUTE
    END AS session_look_forward,
    step_0, step_1, step_2, step_3, step_4,
    step_4 AS conversion_cnt,
    conversion, country, region, city, ip, referrer, landing_page, landing_page_query, landing_page_hash,
    browser, utm_source, utm_campaign, utm_medium, utm_term, utm_content
FROM load_native
WHERE load = 'all'
