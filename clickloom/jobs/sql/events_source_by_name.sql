SELECT
    event_id,
    sources.library AS event_source,
    name AS event_name,
    tracked.library AS own_source,
    count(*) OVER (PARTITION BY event_id) AS copies
FROM tracked
LEFT JOIN (SELECT DISTINCT name, library FROM event_tables) sources USING (name)
