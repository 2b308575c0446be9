WITH marked AS (
    SELECT
        source, session_id, native_id,
        count(DISTINCT session_id) OVER (PARTITION BY source, native_id) AS sessions_of_id,
        count(DISTINCT native_id) OVER (PARTITION BY session_id) AS ids_of_session,
        bool_or(native_id IS NULL) OVER (PARTITION BY session_id) AS lacks_an_id
    FROM session_views
)
SELECT
    source AS library,
    count(DISTINCT session_id) AS generated_sessions,
    count(DISTINCT native_id) AS native_sessions,
    count(DISTINCT native_id) FILTER (sessions_of_id > 1) AS split_native,
    count(DISTINCT session_id) FILTER (ids_of_session > 1) AS merged_generated,
    count(DISTINCT session_id) FILTER (
        ids_of_session = 1 AND sessions_of_id = 1 AND NOT lacks_an_id
    ) AS identical_sessions
FROM marked
GROUP BY source
