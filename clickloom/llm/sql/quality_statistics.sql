-- The counts behind the two fixed quality rules, and whether a document fails them.
WITH
split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM repeated, range(3) AS steps (step) GROUP BY doc_id
),
characters AS (
    SELECT doc_id, sum(length(word)) AS total, sum(len(regexp_extract_all(word, '[#*$%&|<>]'))) AS symbols
    FROM placed
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(total, 0)::BIGINT AS word_chars,
    coalesce(symbols, 0)::BIGINT AS n_symbols,
    coalesce(duplicates, 0) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN characters USING (doc_id) LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
