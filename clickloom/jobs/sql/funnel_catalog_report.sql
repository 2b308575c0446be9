WITH
matches AS (FROM tracked JOIN funnel_steps ON event_name = name WHERE user_id IS NOT NULL),
users AS (
    SELECT
        funnel_name, user_id,
        list(DISTINCT funnel_position) AS visited,
        bool_or(is_conversion) AS converted
    FROM matches
    GROUP BY ALL
),
positions AS (
    SELECT DISTINCT
        funnel_name, funnel_position,
        list_sort(list(funnel_position) OVER (PARTITION BY funnel_name ORDER BY funnel_position)) AS needed
    FROM funnel_steps
)
SELECT
    funnel_name, funnel_position,
    count(event_id) AS event_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (list_has_all(visited, needed)) AS users_through,
    count(DISTINCT user_id) FILTER (list_has_all(visited, needed) AND converted) AS users_converted
FROM positions
LEFT JOIN (FROM matches JOIN users USING (funnel_name, user_id)) USING (funnel_name, funnel_position)
GROUP BY ALL
