WITH
own AS (
    SELECT name, event_id, (user_id, session_id, time, library) AS own_facts
    FROM event_tables
    UNION
    SELECT 'pageviews', event_id, (user_id, session_id, time, library)
    FROM pageviews
),
compared AS (
    FROM own
    FULL JOIN (
        SELECT name, event_id, (user_id, session_id, time, library) AS facts
        FROM tracked
    ) USING (name, event_id)
)
SELECT
    name AS source_table,
    count(own_facts) FILTER (own_facts IS NOT DISTINCT FROM facts) AS matching,
    count(own_facts) FILTER (facts IS NOT NULL AND own_facts IS DISTINCT FROM facts) AS differing,
    count(own_facts) FILTER (facts IS NULL) AS only_in_table,
    count(facts) FILTER (own_facts IS NULL) AS only_in_all_events
FROM unnest(['pageviews', 'view_offer', 'start_signup', 'submit_details', 'complete_signup']) names (name)
LEFT JOIN compared USING (name)
GROUP BY name
