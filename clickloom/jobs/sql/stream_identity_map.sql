SELECT from_user_id, to_user_id, time AS identified_at, target_count
FROM pointers
