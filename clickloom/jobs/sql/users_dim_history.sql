WITH nights AS (SELECT DATE '2024-03-25' + number::INT AS night FROM range(9) numbers (number)),
gaps AS (
    SELECT
        night, user_id, source, time,
        time > lag(time) OVER (PARTITION BY night, user_id, source ORDER BY time) + gap_limit AS after_gap
    FROM usable_views
    JOIN nights ON synced_at < night
),
visits AS (
    SELECT night, user_id, source, number, min(time) AS began, max(time) AS ended
    FROM (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY night, user_id, source ORDER BY time) AS number
        FROM gaps
    )
    GROUP BY ALL
),
totals AS (
    SELECT
        night, v.user_id,
        [sum((step = 1)::INT), sum((step = 2)::INT), sum((step = 3)::INT), sum((step = 4)::INT)]::BIGINT[] AS steps,
        count(DISTINCT (source, number)) FILTER (step = 4) AS registration_cnt
    FROM visits v
    LEFT JOIN tracked e
        ON e.user_id = v.user_id AND library = source AND time BETWEEN began AND ended AND synced_at < night
    GROUP BY ALL
),
versions AS (
    SELECT user_id, night, [steps[1], steps[2], steps[3], steps[4], registration_cnt] AS counts
    FROM (FROM raw_users JOIN nights ON synced_at < night WHERE identity <> 'null')
    LEFT JOIN totals USING (night, user_id)
    QUALIFY counts IS DISTINCT FROM lag(counts) OVER (PARTITION BY user_id ORDER BY night)
)
SELECT
    user_id,
    night AS valid_from,
    lead(night) OVER (PARTITION BY user_id ORDER BY night) AS valid_to,
    counts[1] AS step_1,
    counts[2] AS step_2,
    counts[3] AS step_3,
    counts[4] AS step_4,
    counts[5] AS registration_cnt
FROM versions
