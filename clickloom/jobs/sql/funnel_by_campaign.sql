WITH tagged AS (
    SELECT
        user_id, step_1, step_2, step_3, step_4,
        coalesce(nullif(lower(trim(COLUMNS('utm_(source|medium|campaign)'), ' ')), ''), '(none)')
    FROM counted
)
SELECT
    utm_source, utm_medium, utm_campaign,
    count(*) AS session_count,
    count(DISTINCT user_id) AS user_count,
    count(*) FILTER (step_1 > 0) AS step_1_sessions,
    count(*) FILTER (step_2 > 0) AS step_2_sessions,
    count(*) FILTER (step_3 > 0) AS step_3_sessions,
    count(*) FILTER (step_4 > 0) AS step_4_sessions,
    step_4_sessions / session_count AS conversion_rate
FROM tagged
GROUP BY utm_source, utm_medium, utm_campaign
