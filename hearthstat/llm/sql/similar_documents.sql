WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\s\p{Z}]+') AS words FROM documents
), grams AS (
    SELECT DISTINCT doc_id, array_to_string(words[first:first + 4], ' ') AS gram
    FROM worded, generate_series(1, greatest(len(words) - 4, 1)) AS starts(first)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a
    JOIN sized b ON a.gram = b.gram AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, min(other) AS class_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links,
       doc_id = class_id AS kept
FROM reached r
GROUP BY doc_id
