SELECT session_id, user_id, step_0, step_1, step_2, step_3, step_4, step_4 AS conversion_cnt
FROM counted
WHERE step_0 IS NOT NULL
