WITH
timed_steps AS (FROM event_tables WHERE user_id IS NOT NULL AND time IS NOT NULL),
properties AS (
    SELECT
        name, user_id, time,
        unnest(['offer_code', 'form_name', 'invalid_fields']) AS property,
        unnest([offer_code, form_name, invalid_fields::TEXT]) AS value
    FROM timed_steps
    WHERE step < 4
)
SELECT
    p.name AS event_name,
    property, value,
    count(DISTINCT p.user_id) AS user_count,
    count(DISTINCT c.user_id) AS converted_users,
    converted_users / user_count AS conversion_rate
FROM properties p
LEFT JOIN timed_steps c ON c.step = 4 AND c.user_id = p.user_id AND c.time > p.time
WHERE value IS NOT NULL
GROUP BY p.name, property, value
