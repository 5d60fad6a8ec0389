-- Each document without the words under a run of 50 that a document with a smaller doc_id has too.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT row_no, doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
runs AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS run
    FROM placed
),
judged AS (
    SELECT row_no, place, word, place + 49 <= total AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
    FROM runs
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (WHERE removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
