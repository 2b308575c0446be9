WITH
weeks AS (
    SELECT user_id, date_trunc('week', time)::DATE AS week, bool_or(step = 4) AS converts
    FROM timed
    GROUP BY ALL
),
users AS (
    SELECT user_id, min(week) AS cohort_week, arg_min(converts, week) AS converted
    FROM weeks
    GROUP BY user_id
),
followed AS (
    SELECT
        *,
        unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7))::INT AS week_offset
    FROM users
)
SELECT
    cohort_week, converted, week_offset,
    count(*) AS cohort_users,
    count(week) AS active_users,
    count(week) / count(*) AS retention
FROM followed f
LEFT JOIN weeks w ON w.user_id = f.user_id AND week = cohort_week + 7 * week_offset
GROUP BY ALL
