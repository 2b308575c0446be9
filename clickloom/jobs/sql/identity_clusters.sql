-- Only an id without a smaller neighbour can be the smallest of its cluster.
WITH RECURSIVE
links AS (
    SELECT from_user_id AS one, to_user_id AS other
    FROM user_migrations
    UNION
    SELECT to_user_id, from_user_id
    FROM user_migrations
    UNION
    SELECT a.user_id, b.user_id
    FROM raw_users a
    JOIN raw_users b USING (identity)
    WHERE lower(trim(identity, ' ')) NOT IN ('', 'null')
),
ids AS (SELECT user_id FROM raw_users UNION SELECT one FROM links WHERE one IS NOT NULL),
reached AS (
    SELECT user_id, user_id AS origin
    FROM ids
    WHERE NOT EXISTS (FROM links WHERE one = user_id AND other < one)
    UNION
    SELECT other, origin
    FROM reached
    JOIN links ON one = user_id
    WHERE other > origin
)
SELECT user_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY user_id
