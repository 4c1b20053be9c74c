"""DuckDB SQL reference implementations of the corpus queries: simple, slow and independent of the Spark code."""

PASSAGE_DEDUP_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeats AS (SELECT *, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS opens_repeat FROM passages),
judged AS (
    SELECT *, bool_or(opens_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM repeats
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM judged WHERE NOT is_removed GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_no)
"""

ARCHIVED_RECORDS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
stored AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS stored_by FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(stored_by IS DISTINCT FROM page_id, 'revisit', 'response') AS record_type,
    if(stored_by IS DISTINCT FROM page_id, stored_by, NULL) AS refers_to
FROM stored
"""
