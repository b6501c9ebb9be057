-- Next source state after the fetch batch: stored rows updated by their fetches, new keys added.
WITH st AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, lower(url) AS url_key,
           row_number() OVER (PARTITION BY lower(url) ORDER BY discovered_at DESC, source_id) AS rn
    FROM source_state) WHERE rn = 1
), f AS (
  SELECT DISTINCT fetch_id, url, lower(url) AS url_key, fetched_at, http_status, etag, sha256(body) AS checksum_sha256,
    CASE WHEN lower(url) LIKE '%.pdf' OR lower(coalesce(content_type, '')) LIKE 'application/pdf%' THEN 'pdf' ELSE 'html' END AS kind
  FROM fetches WHERE http_status IS NOT NULL
), o AS (
  SELECT *,
    row_number() OVER (PARTITION BY url_key ORDER BY fetched_at, checksum_sha256 NULLS FIRST, fetch_id) AS a,
    row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, checksum_sha256 DESC NULLS LAST, fetch_id DESC) AS z,
    max(fetched_at) OVER (PARTITION BY url_key) AS max_at
  FROM f
), fi AS (SELECT * FROM o WHERE a = 1), la AS (SELECT * FROM o WHERE z = 1),
k AS (SELECT url_key FROM st UNION SELECT url_key FROM fi),
h AS (SELECT url_key, sha256(url_key) AS hx FROM k)
SELECT k.url_key,
  coalesce(st.source_id, substr(hx, 1, 8) || '-' || substr(hx, 9, 4) || '-' || substr(hx, 13, 4) || '-' || substr(hx, 17, 4) || '-' || substr(hx, 21, 12)) AS source_id,
  st.company_id,
  CASE WHEN st.source_id IS NOT NULL THEN st.url ELSE fi.url END AS url,
  CASE WHEN st.source_id IS NOT NULL THEN st.source_type ELSE fi.kind END AS source_type,
  CASE WHEN st.source_id IS NOT NULL THEN st.discovered_at ELSE fi.fetched_at END AS discovered_at,
  CASE WHEN st.last_fetched_at IS NULL THEN la.max_at WHEN la.max_at IS NULL THEN st.last_fetched_at ELSE greatest(st.last_fetched_at, la.max_at) END AS last_fetched_at,
  CASE WHEN la.url_key IS NOT NULL THEN la.http_status ELSE st.http_status END AS http_status,
  CASE WHEN la.url_key IS NOT NULL THEN la.etag ELSE st.etag END AS etag,
  CASE WHEN la.url_key IS NOT NULL THEN la.checksum_sha256 ELSE st.checksum_sha256 END AS checksum_sha256,
  CASE WHEN st.source_id IS NOT NULL THEN st.robots_allowed ELSE true END AS robots_allowed
FROM k JOIN h USING (url_key) LEFT JOIN st USING (url_key) LEFT JOIN fi USING (url_key) LEFT JOIN la USING (url_key)
