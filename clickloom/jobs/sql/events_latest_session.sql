SELECT
    e.event_id, s.session_id,
    epoch_us(e.time) - epoch_us(start_time) AS micros_since_start,
    epoch_us(greatest(e.time, end_time)) - epoch_us(end_time) AS micros_after_end
FROM tracked e
ASOF LEFT JOIN (
    FROM sessions
    QUALIFY row_number() OVER (PARTITION BY user_id, start_time ORDER BY event_id) = 1
) s
    ON s.user_id = e.user_id
    AND e.time >= start_time
