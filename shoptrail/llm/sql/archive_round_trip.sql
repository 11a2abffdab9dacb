WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), records AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS original,
        strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, original, NULL) AS refers_to
FROM records
