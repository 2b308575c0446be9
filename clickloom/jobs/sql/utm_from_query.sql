WITH
written AS (
    SELECT
        session_id, tag, stored,
        nullif([piece[len(tag) + 2:] FOR piece IN pieces IF starts_with(piece, tag || '=')][1], '') AS value
    FROM (
        SELECT DISTINCT *, string_split(regexp_replace(landing_page_query, '^\?', ''), '&') AS pieces
        FROM raw_sessions
    ) UNPIVOT INCLUDE NULLS (stored FOR tag IN (utm_source, utm_campaign, utm_medium, utm_term, utm_content))
),
decoded AS (
    SELECT
        *,
        CASE
            WHEN contains(regexp_replace(value, '%[0-9A-Fa-f]{2}', '_', 'g'), '%') THEN value
            ELSE coalesce(try(url_decode(replace(value, '+', ' '))), value)
        END AS found
    FROM written
)
SELECT
    session_id,
    max(found) FILTER (tag = 'utm_source') AS utm_source,
    max(found) FILTER (tag = 'utm_campaign') AS utm_campaign,
    max(found) FILTER (tag = 'utm_medium') AS utm_medium,
    max(found) FILTER (tag = 'utm_term') AS utm_term,
    max(found) FILTER (tag = 'utm_content') AS utm_content,
    count(*) FILTER (found IS DISTINCT FROM stored)::INT AS mismatches
FROM decoded
GROUP BY session_id
