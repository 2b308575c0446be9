WITH landings AS (
    SELECT DISTINCT
        *,
        EXISTS (
            FROM tracked e
            WHERE step = 4 AND e.user_id = s.user_id AND e.session_id = s.session_id
        ) AS converts
    FROM raw_sessions s
    WHERE landing_page IS NOT NULL
)
SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, landing_page)::INT AS page_rank,
    landing_page,
    count(*) AS session_count,
    count(*) FILTER (converts) AS converting_sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS session_share
FROM landings
GROUP BY country, landing_page
QUALIFY page_rank <= 10
