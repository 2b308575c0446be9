SELECT user_id, identity, step_1, step_2, step_3, step_4, registration_cnt
FROM load_users
WHERE mode = 'native' AND load = CASE WHEN user_id IN (FROM active_users) THEN 'all' ELSE 'first' END
