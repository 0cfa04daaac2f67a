-- A word goes if it lies in 13 consecutive words that a document with a smaller id has too.
WITH windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 13 AS whole
    FROM (${document_words})
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
starts AS (
    SELECT *, whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
),
judged AS (
    SELECT *, bool_or(repeated) OVER behind AS removed
    FROM starts
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
