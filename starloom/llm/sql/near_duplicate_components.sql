-- Documents link if they share three quarters of their five-word shingles, A-Z in lower case.
WITH RECURSIVE lowered AS (
    SELECT * REPLACE (
        translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    )
    FROM (${document_words})
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM lowered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents
    LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM sized AS own
    JOIN sized AS other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (own.n_shingles + other.n_shingles - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes
JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
