SELECT user_id, coalesce(sum(COLUMNS('step_[1-4]')), 0)::BIGINT, sum(conversion)::BIGINT AS registration_cnt
FROM counted
GROUP BY user_id
