-- Document versions to add: one per (key, checksum) the key's stored source does not hold yet.
WITH st AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, lower(url) AS url_key,
           row_number() OVER (PARTITION BY lower(url) ORDER BY discovered_at DESC, source_id) AS rn
    FROM source_state) WHERE rn = 1
), f AS (
  SELECT DISTINCT fetch_id, url, lower(url) AS url_key, fetched_at, sha256(body) AS checksum_sha256,
    CASE WHEN lower(url) LIKE '%.pdf' OR lower(coalesce(content_type, '')) LIKE 'application/pdf%' THEN 'pdf' ELSE 'html' END AS kind
  FROM fetches WHERE http_status IS NOT NULL AND body IS NOT NULL
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url_key, checksum_sha256 ORDER BY fetched_at, fetch_id) AS rn FROM f
  ) WHERE rn = 1
), held AS (
  SELECT DISTINCT st.url_key, d.checksum_sha256 FROM document_versions d JOIN st ON d.source_id = st.source_id
)
SELECT url_key, checksum_sha256,
  CASE WHEN kind = 'pdf' THEN 'report' ELSE 'unknown' END AS doc_type,
  CASE WHEN kind = 'pdf' THEN NULL ELSE url END AS html_snapshot_url,
  CASE WHEN kind = 'pdf' THEN url END AS pdf_blob_url,
  NULL::VARCHAR AS lang, fetched_at AS created_at
FROM firsts
WHERE (url_key, checksum_sha256) NOT IN (SELECT (url_key, checksum_sha256) FROM held)
