SELECT
    event_id, user_id,
    coalesce(to_user_id, user_id) AS stitched_user_id,
    to_user_id IS NOT NULL AS was_stitched,
    pointers.time AS identified_at
FROM tracked
LEFT JOIN pointers ON from_user_id = user_id
