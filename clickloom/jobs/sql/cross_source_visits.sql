WITH marked AS (
    SELECT
        *,
        NOT EXISTS (
            FROM sessions earlier
            WHERE earlier.user_id = s.user_id
                AND (earlier.start_time, earlier.event_id) < (s.start_time, s.event_id)
                AND earlier.end_time + earlier.gap_limit >= s.start_time
        ) AS opens_visit
    FROM sessions s
)
SELECT
    user_id, visit_index,
    min(start_time) AS visit_start,
    max(end_time) AS visit_end,
    count(*) AS session_count,
    sum(pageview_count)::BIGINT AS pageview_count,
    list_sort(list(DISTINCT source)) AS libraries
FROM (
    SELECT *, count(*) FILTER (opens_visit) OVER (PARTITION BY user_id ORDER BY start_time) AS visit_index
    FROM marked
)
GROUP BY user_id, visit_index
