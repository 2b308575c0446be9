SELECT user_id, final_user_id, hops, reaches_cycle
FROM final_ids
