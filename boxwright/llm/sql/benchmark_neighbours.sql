-- The ten documents with the highest integer BM25 score for each benchmark item.
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL SELECT false, item_id, text FROM benchmark
), terms AS (
    SELECT is_document, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE is_document GROUP BY ALL
), postings AS (
    SELECT *, count(DISTINCT doc_id) OVER () AS n_documents, sum(tf) OVER () AS n_terms,
        sum(tf) OVER (PARTITION BY doc_id) AS length, count(*) OVER (PARTITION BY term) AS df
    FROM counts
), impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * n_documents // n_terms))) AS impact
    FROM postings
), scores AS (
    SELECT item_id, doc_id, sum(impact)::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE NOT is_document)
    JOIN impacts USING (term) GROUP BY ALL HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10
