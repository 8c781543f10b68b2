WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents
), places AS (
    SELECT doc_id, place, bytes[place:place] AS byte, bytes[place:place + 99] AS ahead
    FROM (SELECT doc_id, bytes, unnest(range(1, n_bytes + 1)) AS place FROM texts)
), starts AS (
    SELECT doc_id, place, byte,
        octet_length(ahead) = 100 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM places
), covered AS (
    SELECT doc_id, place, byte, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed
    FROM starts
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN spans USING (doc_id) GROUP BY doc_id, n_bytes
