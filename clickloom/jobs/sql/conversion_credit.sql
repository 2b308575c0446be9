WITH
touches AS (
    SELECT c.event_id, channel, pow(0.5, (epoch_us(c.time) - epoch_us(start_time)) / (168 * 3600e6)) AS weight
    FROM timed c
    JOIN sessions s ON s.user_id = c.user_id AND start_time BETWEEN c.time - INTERVAL 720 HOUR AND c.time
    WHERE step = 4
),
shares AS (
    SELECT
        channel,
        1 / count(*) OVER of_conversion AS linear,
        weight / sum(weight) OVER of_conversion AS decay
    FROM touches
    WINDOW of_conversion AS (PARTITION BY event_id)
)
SELECT channel, count(*) AS touch_count, sum(linear) AS linear_credit, sum(decay) AS decay_credit
FROM shares
GROUP BY channel
