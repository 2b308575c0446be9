-- Definitions that every statement may use. Those named load_* exist twice: for the first load and for all rows.
WITH
loads (load, cutoff) AS (VALUES ('first', TIMESTAMP '2024-03-25'), ('all', TIMESTAMP 'infinity')),
tracked AS (
    SELECT DISTINCT
        event_id, user_id, session_id, time,
        event_table_name AS name,
        library, synced_at,
        coalesce(
            list_position(['view_offer', 'start_signup', 'submit_details', 'complete_signup'], name),
            0
        ) AS step
    FROM all_events
),
timed AS (FROM tracked WHERE user_id IS NOT NULL AND time IS NOT NULL),
actions AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, session_id ORDER BY time, event_id) AS place
    FROM timed
    WHERE session_id IS NOT NULL AND name NOT IN ('pageviews', 'sessions')
),
event_tables AS (
    SELECT DISTINCT 'view_offer' AS name, 1 AS step, *
    FROM view_offer
    UNION ALL BY NAME
    SELECT DISTINCT 'start_signup' AS name, 2 AS step, *
    FROM start_signup
    UNION ALL BY NAME
    SELECT DISTINCT 'submit_details' AS name, 3 AS step, *
    FROM submit_details
    UNION ALL BY NAME
    SELECT DISTINCT 'complete_signup' AS name, 4 AS step, *
    FROM complete_signup
),
usable_views AS (
    SELECT DISTINCT
        * EXCLUDE (session_id),
        session_id AS native_id,
        coalesce(library, 'unknown') AS source,
        CASE WHEN library = 'web' THEN INTERVAL 30 MINUTE ELSE INTERVAL 5 MINUTE END AS gap_limit
    FROM pageviews
    WHERE user_id IS NOT NULL AND time IS NOT NULL
),
load_views AS (
    SELECT
        *,
        sum(opens) OVER timeline::BIGINT AS session_index,
        concat_ws('_', user_id, source, session_index) AS session_id
    FROM (
        SELECT
            *,
            lag(time) OVER (PARTITION BY load, user_id, source ORDER BY time, event_id) AS previous_time,
            CASE WHEN time <= previous_time + gap_limit THEN 0 ELSE 1 END AS opens
        FROM usable_views
        JOIN loads ON synced_at < cutoff
    )
    WINDOW timeline AS (PARTITION BY load, user_id, source ORDER BY time, event_id)
),
load_sessions AS (
    SELECT *, time AS start_time, max(time) OVER whole AS end_time, count(*) OVER whole AS pageview_count
    FROM load_views
    WINDOW whole AS (PARTITION BY load, session_id)
    QUALIFY opens = 1
),
load_events AS (
    SELECT l.load, e.* EXCLUDE (session_id), e.session_id AS native_id, s.session_id
    FROM tracked e
    JOIN loads l ON e.synced_at < l.cutoff
    LEFT JOIN load_sessions s
        ON s.load = l.load
        AND s.user_id = e.user_id
        AND s.source = e.library
        AND e.time BETWEEN start_time AND end_time
),
load_counted AS (
    SELECT *, coalesce(step_4 > 0, false)::INT AS conversion
    FROM load_sessions
    LEFT JOIN (
        SELECT
            load, session_id,
            min(time) FILTER (step = 4) AS conversion_time,
            count(*) FILTER (step = 0) AS step_0,
            count(*) FILTER (step = 1) AS step_1,
            count(*) FILTER (step = 2) AS step_2,
            count(*) FILTER (step = 3) AS step_3,
            count(*) FILTER (step = 4) AS step_4
        FROM load_events
        GROUP BY ALL
    ) USING (load, session_id)
),
load_native AS (
    SELECT
        *,
        coalesce(step_4 > 0, false)::INT AS conversion,
        row_number() OVER (
            PARTITION BY load, user_id, library
            ORDER BY time NULLS LAST, session_id
        ) AS session_index
    FROM (SELECT DISTINCT * FROM raw_sessions JOIN loads ON synced_at < cutoff)
    JOIN (
        SELECT load, user_id, session_id, max(time) AS end_time
        FROM pageviews
        JOIN loads ON synced_at < cutoff
        GROUP BY ALL
    ) USING (load, user_id, session_id)
    LEFT JOIN (
        SELECT
            load, user_id, session_id,
            count(*) FILTER (step = 0) AS step_0,
            count(*) FILTER (step = 1) AS step_1,
            count(*) FILTER (step = 2) AS step_2,
            count(*) FILTER (step = 3) AS step_3,
            count(*) FILTER (step = 4) AS step_4
        FROM tracked
        JOIN loads ON synced_at < cutoff
        GROUP BY ALL
    ) USING (load, user_id, session_id)
),
load_users AS (
    SELECT *
    FROM (FROM raw_users JOIN loads ON synced_at < cutoff, (VALUES ('generated'), ('native')) modes (mode))
    LEFT JOIN (
        SELECT
            mode, load, user_id,
            sum(COLUMNS('step_[1-4]'))::BIGINT,
            sum(conversion)::BIGINT AS registration_cnt
        FROM (
            SELECT 'generated' AS mode, load, user_id, COLUMNS('step_[1-4]'), conversion
            FROM load_counted
            UNION ALL
            SELECT 'native', load, user_id, COLUMNS('step_[1-4]'), conversion
            FROM load_native
        )
        GROUP BY mode, load, user_id
    ) USING (mode, load, user_id)
    WHERE identity <> 'null'
),
session_views AS (FROM load_views WHERE load = 'all'),
sessions AS (
    SELECT *, coalesce(lower(utm_medium), '(none)') AS channel
    FROM load_sessions
    WHERE load = 'all'
),
counted AS (FROM load_counted WHERE load = 'all'),
active_users AS (
    SELECT DISTINCT user_id
    FROM timed
    WHERE time > (SELECT max(time) FROM tracked WHERE synced_at < '2024-03-25')
),
pointers AS (
    SELECT
        from_user_id, to_user_id, time,
        count(DISTINCT to_user_id) OVER (PARTITION BY from_user_id) AS target_count
    FROM user_migrations
    WHERE from_user_id <> to_user_id
    QUALIFY row_number() OVER (PARTITION BY from_user_id ORDER BY time DESC NULLS LAST, to_user_id) = 1
),
final_ids AS (
    WITH RECURSIVE walks AS (
        SELECT from_user_id AS user_id, to_user_id AS reached, [from_user_id] AS passed
        FROM pointers
        UNION ALL
        SELECT user_id, to_user_id, list_append(passed, reached)
        FROM walks
        JOIN pointers ON from_user_id = reached
        WHERE NOT list_contains(passed, reached)
    )
    SELECT
        user_id,
        list_contains(passed, reached) AS reaches_cycle,
        CASE
            WHEN reaches_cycle THEN list_min(passed[list_position(passed, reached):])
            ELSE reached
        END AS final_user_id,
        CASE WHEN NOT reaches_cycle THEN len(passed)::INT END AS hops
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY len(passed) DESC) = 1
)
