SELECT event_id, user_id, time AS started_at, time + INTERVAL 24 HOUR AS deadline
FROM timed s
WHERE step = 2
    AND deadline < (SELECT max(time) FROM timed)
    AND NOT EXISTS (
        FROM timed c
        WHERE c.step = 4 AND c.user_id = s.user_id AND c.time BETWEEN s.time AND s.time + INTERVAL 24 HOUR
    )
