WITH hosts AS (
    SELECT DISTINCT
        *,
        regexp_replace(
            lower(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1)),
            '^www\.',
            ''
        ) AS found
    FROM raw_sessions
)
SELECT
    CASE
        WHEN coalesce(referrer, '') = '' THEN '(direct)'
        WHEN found = '' THEN '(invalid)'
        ELSE found
    END AS host,
    count(*) AS session_count,
    count(DISTINCT user_id) AS user_count,
    count(utm_source) AS tagged_sessions
FROM hosts
GROUP BY host
