WITH positions AS (
    SELECT funnel_name, coalesce(funnel_position, 0) AS position, count(*) AS event_count
    FROM (
        SELECT funnel_name, name AS event_name
        FROM tracked, (SELECT DISTINCT funnel_name FROM funnel_steps)
    )
    LEFT JOIN funnel_steps USING (funnel_name, event_name)
    GROUP BY ALL
)
SELECT
    funnel_name,
    position AS funnel_position,
    'step_' || position AS column_name,
    event_count,
    row_number() OVER (PARTITION BY funnel_name ORDER BY event_count DESC, position)::INT AS frequency_rank
FROM positions
