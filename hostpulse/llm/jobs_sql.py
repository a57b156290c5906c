"""DuckDB equivalents of the corpus jobs that can be expressed in SQL. Queries expect views named after the tables."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# Every five hex digits of the SHA-1 digest encode to four Base32 characters.
ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS hex_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id,
       payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               ((('0x' || substr(hex_digest, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) & 31) + 1
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id IS NOT DISTINCT FROM response_id, 'response', 'revisit') AS record_type,
       if(page_id IS NOT DISTINCT FROM response_id, NULL, response_id) AS refers_to
FROM payloads
"""
