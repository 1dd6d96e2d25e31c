"""Unoptimized DuckDB reference SQL for the queries that plain SQL can express. Tests compare results against it."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))])
               AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM shingles a JOIN shingles b USING (shingle)
    JOIN sizes of_a ON of_a.doc_id = a.doc_id JOIN sizes of_b ON of_b.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, of_a.n, of_b.n
    HAVING 100 * count(*) >= 75 * (of_a.n + of_b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, target FROM reach JOIN links ON source = reached
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS in_hex,
           nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(in_hex, 1 + i // 4 * 5, 5))::INT >> (15 - i % 4 * 5)) % 32
           ]
           FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""
