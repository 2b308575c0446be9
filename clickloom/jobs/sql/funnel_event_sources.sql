SELECT DISTINCT name AS event_name, library AS event_source
FROM event_tables
