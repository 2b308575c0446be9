WITH
marked AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER history AND NOT bool_or(step = 4) OVER history AS counts
    FROM timed
    WHERE name NOT IN ('pageviews', 'sessions')
    WINDOW history AS (PARTITION BY user_id ORDER BY time, event_id)
),
paths AS (
    SELECT coalesce(
        array_to_string(
            list_reverse((list(name ORDER BY time DESC, event_id DESC) FILTER (counts))[:4]),
            ' > '
        ),
        ''
    ) AS path
    FROM marked
    GROUP BY user_id
    HAVING bool_or(step = 4)
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, path)::INT AS path_rank,
    path,
    count(*) AS user_count,
    count(*) / sum(count(*)) OVER () AS user_share
FROM paths
GROUP BY path
QUALIFY path_rank <= 50
