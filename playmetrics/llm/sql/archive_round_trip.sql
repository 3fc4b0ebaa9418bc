WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), judged AS (
    SELECT *, payload_bytes >= 1000 AND row_number() OVER equal > 1 AS is_revisit, first(page_id) OVER equal AS stored_by
    FROM payloads
    WINDOW equal AS (PARTITION BY payload_digest ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, stored_by, NULL) AS refers_to
FROM judged
