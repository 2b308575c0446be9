SELECT
    identity,
    count(DISTINCT user_id) AS user_count,
    min(joindate) AS first_seen,
    first(email ORDER BY last_modified DESC NULLS LAST, user_id) FILTER (email IS NOT NULL) AS email,
    count(session_id) AS session_count,
    coalesce(sum(COLUMNS('step_[1-4]')), 0)::BIGINT,
    count(*) FILTER (conversion = 1) AS registration_cnt
FROM raw_users
LEFT JOIN counted USING (user_id)
WHERE identity <> 'null'
GROUP BY identity
