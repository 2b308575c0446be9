WITH gaps AS (
    SELECT
        user_id AS original_id,
        coalesce(final_user_id, user_id) AS person,
        source, time,
        time > lag(time) OVER (PARTITION BY person, source ORDER BY time) + gap_limit AS after_gap
    FROM usable_views
    LEFT JOIN final_ids USING (user_id)
)
SELECT
    concat_ws('_', person, source, number) AS session_id,
    person AS user_id,
    min(time) AS session_start_time,
    max(time) AS session_end_time,
    count(*) AS pageview_count,
    count(DISTINCT original_id) AS original_ids
FROM (
    SELECT *, 1 + count(*) FILTER (after_gap) OVER (PARTITION BY person, source ORDER BY time) AS number
    FROM gaps
)
GROUP BY person, source, number
