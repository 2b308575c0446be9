SELECT
    user_id,
    joindate AS first_session_time,
    last_modified AS last_updated,
    identity, email, bets_id, bets_approved, signup_type, step_1, step_2, step_3, step_4, registration_cnt
FROM load_users
WHERE mode = 'generated' AND load = 'all'
