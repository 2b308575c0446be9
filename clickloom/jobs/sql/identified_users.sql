SELECT
    user_id,
    joindate AS first_session_time,
    last_modified AS last_updated,
    identity, email, bets_id, bets_approved, signup_type
FROM raw_users
WHERE identity <> 'null'
