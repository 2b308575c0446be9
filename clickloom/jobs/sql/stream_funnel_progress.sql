SELECT
    user_id,
    max(step) AS furthest_step,
    count(*) AS funnel_events,
    min(time) FILTER (step = 1) AS step_1_time,
    min(time) FILTER (step = 2) AS step_2_time,
    min(time) FILTER (step = 3) AS step_3_time,
    min(time) FILTER (step = 4) AS step_4_time,
    count(DISTINCT step) = furthest_step
        AND (
            step_1_time > step_2_time OR step_2_time > step_3_time OR step_3_time > step_4_time
        ) IS NOT TRUE AS in_order
FROM timed
WHERE step > 0
GROUP BY user_id
