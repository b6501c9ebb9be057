-- Checksum, kind and byte length of every distinct fetch with a body.
SELECT DISTINCT
  fetch_id,
  sha256(body) AS checksum_sha256,
  CASE WHEN lower(url) LIKE '%.pdf' OR lower(coalesce(content_type, '')) LIKE 'application/pdf%' THEN 'pdf' ELSE 'html' END AS kind,
  octet_length(body)::BIGINT AS content_length
FROM fetches
WHERE body IS NOT NULL
