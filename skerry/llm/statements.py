"""DuckDB statements that give the results of some jobs by plainer means. The tests compare the two."""

EXACT_COPIES_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = min(doc_id) OVER same_text AS kept,
       sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain FROM documents)
WINDOW same_text AS (PARTITION BY plain)
"""

ARCHIVED_PAGES_SQL = """
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda letter: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + ((('0x' || substr(digest, 1 + letter // 4 * 5, 5))::BIGINT >> (15 - letter % 4 * 5)) & 31),
           1
       )), '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
"""
