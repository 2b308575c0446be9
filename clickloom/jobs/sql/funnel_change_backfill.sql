WITH steps AS (FROM funnel_steps WHERE funnel_name = 'slip'),
labelled AS (
    SELECT s.user_id, s.session_id, e.event_id, funnel_position, is_conversion
    FROM sessions s
    LEFT JOIN load_events e ON e.load = 'all' AND e.session_id = s.session_id
    LEFT JOIN steps ON event_name = e.name
),
covered AS (
    SELECT 'sessions_fact' AS table_name, session_id AS own_session, *
    FROM labelled
    UNION ALL BY NAME
    SELECT 'users_dim' AS table_name, *
    FROM (SELECT user_id FROM raw_users WHERE identity <> 'null')
    LEFT JOIN labelled USING (user_id)
),
totals AS (
    SELECT
        table_name, user_id, own_session,
        count(event_id) AS events,
        list(funnel_position) AS reached,
        CASE WHEN count(session_id) > 0 THEN count(DISTINCT session_id) FILTER (is_conversion) END AS converting
    FROM covered
    GROUP BY ALL
),
funnel AS (
    SELECT coalesce(list(DISTINCT funnel_position ORDER BY funnel_position), []) AS positions
    FROM steps
    WHERE funnel_position > 0
)
SELECT
    table_name, user_id,
    own_session AS session_id,
    CASE WHEN events > 0 THEN [len([hit FOR hit IN reached IF hit = place]) FOR place IN positions] END AS step_counts,
    converting AS converting_sessions
FROM totals, funnel
