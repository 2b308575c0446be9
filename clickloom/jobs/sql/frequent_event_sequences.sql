-- Each journey keeps the earliest end of every frequent pattern, and is extended by all of its later actions.
WITH RECURSIVE
total AS (SELECT count(DISTINCT (user_id, session_id)) AS journeys FROM actions),
found AS (
    SELECT DISTINCT user_id, session_id, []::VARCHAR[] AS pattern, 0::BIGINT AS ends_at
    FROM actions
    UNION ALL
    SELECT user_id, session_id, list_append(pattern, name), min(place)
    FROM found
    JOIN actions USING (user_id, session_id)
    WHERE place > ends_at AND len(pattern) < 4
    GROUP BY user_id, session_id, pattern, name
    QUALIFY 50 * count(*) OVER (PARTITION BY pattern, name) >= (FROM total)
)
SELECT pattern, count(*) AS journey_count, count(*) / (FROM total) AS support
FROM found
WHERE len(pattern) >= 2
GROUP BY pattern
