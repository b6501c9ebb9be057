-- Keys added, removed or changed between the stored source state and the state after the batch.
WITH st AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, lower(url) AS url_key,
           row_number() OVER (PARTITION BY lower(url) ORDER BY discovered_at DESC, source_id) AS rn
    FROM source_state) WHERE rn = 1
), f AS (
  SELECT DISTINCT fetch_id, lower(url) AS url_key, fetched_at, sha256(body) AS checksum_sha256
  FROM fetches WHERE http_status IS NOT NULL
), la AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, checksum_sha256 DESC NULLS LAST, fetch_id DESC) AS z
    FROM f) WHERE z = 1
), after AS (
  SELECT coalesce(st.url_key, la.url_key) AS url_key,
         CASE WHEN la.url_key IS NOT NULL THEN la.checksum_sha256 ELSE st.checksum_sha256 END AS new_checksum
  FROM st FULL OUTER JOIN la USING (url_key)
)
SELECT a.url_key,
  CASE WHEN st.url_key IS NULL THEN 'added' ELSE 'changed' END AS change,
  st.checksum_sha256 AS old_checksum, a.new_checksum
FROM after a LEFT JOIN st USING (url_key)
WHERE st.url_key IS NULL OR st.checksum_sha256 IS DISTINCT FROM a.new_checksum
