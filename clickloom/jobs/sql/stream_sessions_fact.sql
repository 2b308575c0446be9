SELECT
    session_id, user_id,
    start_time AS session_start_time,
    end_time AS session_end_time,
    step_1, step_2, step_3, step_4, conversion
FROM counted
