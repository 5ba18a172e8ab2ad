-- The bytes that stay when every string of 200 bytes that starts in two places is removed.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS size FROM documents
), bytes AS (
    SELECT doc_id, unnest(list_transform(range(1, size + 1), lambda at_: {
        position: at_, byte: hex(data[at_:at_]), string: data[at_:at_ + 199]}), recursive := true)
    FROM texts
), judged AS (
    SELECT doc_id, position, byte,
        octet_length(string) = 200 AND count(*) OVER (PARTITION BY string) > 1 AS is_repeat
    FROM bytes
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
), edges AS (
    SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY position) AS follows_removed
    FROM marked
)
SELECT doc_id, count(byte) AS n_bytes, count(byte) FILTER (removed) AS n_removed,
    count(byte) FILTER (removed AND NOT follows_removed) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN edges USING (doc_id) GROUP BY doc_id
