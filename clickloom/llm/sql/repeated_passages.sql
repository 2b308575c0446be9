-- A byte goes if it lies in a string of 50 bytes that an earlier document has too. A byte is two hexadecimal digits.
WITH
spelled AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
split AS (SELECT doc_id, regexp_extract_all(digits, '..') AS octets FROM spelled),
placed AS (SELECT doc_id, unnest(octets) AS octet, unnest(range(len(octets))) AS place FROM split),
windows AS (
    SELECT *, string_agg(octet, '') OVER onward AS ahead
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT doc_id, place, octet, length(ahead) = 100 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(octet, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
