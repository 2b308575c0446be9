WITH RECURSIVE
ages (age, cutoff) AS (VALUES ('old', TIMESTAMP '2024-02-01'), ('new', TIMESTAMP 'infinity')),
targets AS (
    SELECT age, from_user_id, to_user_id
    FROM user_migrations
    JOIN ages ON synced_at < cutoff
    WHERE from_user_id <> to_user_id
    QUALIFY row_number() OVER (PARTITION BY age, from_user_id ORDER BY time DESC NULLS LAST, to_user_id) = 1
),
chains AS (
    SELECT age, from_user_id AS user_id, to_user_id AS reached, [from_user_id] AS passed
    FROM targets
    UNION ALL
    SELECT c.age, user_id, to_user_id, list_append(passed, reached)
    FROM chains c
    JOIN targets t ON t.age = c.age AND from_user_id = reached
    WHERE NOT list_contains(passed, reached)
),
ends AS (
    SELECT age, user_id, coalesce(list_min(passed[list_position(passed, reached):]), reached) AS final_id
    FROM chains
    QUALIFY row_number() OVER (PARTITION BY age, user_id ORDER BY len(passed) DESC) = 1
),
gaps AS (
    SELECT
        age, source, time,
        coalesce(final_id, user_id) AS person,
        time > lag(time) OVER (PARTITION BY age, person, source ORDER BY time) + gap_limit AS after_gap
    FROM (FROM usable_views, ages)
    LEFT JOIN ends USING (age, user_id)
),
visits AS (
    SELECT age, person, source, concat_ws('_', person, source, number) AS visit, min(time) AS began, max(time) AS ended
    FROM (
        SELECT *, 1 + count(*) FILTER (after_gap) OVER (PARTITION BY age, person, source ORDER BY time) AS number
        FROM gaps
    )
    GROUP BY ALL
),
placed AS (
    SELECT e.age, event_id, e.person, visit
    FROM (
        SELECT *, coalesce(final_id, user_id) AS person
        FROM (FROM tracked, ages)
        LEFT JOIN ends USING (age, user_id)
    ) e
    LEFT JOIN visits v ON v.age = e.age AND v.person = e.person AND source = library AND time BETWEEN began AND ended
)
SELECT
    event_id,
    earlier.person AS old_user_id,
    later.person AS new_user_id,
    earlier.visit AS old_session_id,
    later.visit AS new_session_id
FROM placed earlier
JOIN placed later USING (event_id)
WHERE earlier.age = 'old'
    AND later.age = 'new'
    AND (old_user_id IS DISTINCT FROM new_user_id OR old_session_id IS DISTINCT FROM new_session_id)
