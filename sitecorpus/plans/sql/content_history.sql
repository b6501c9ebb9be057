-- Content timeline per URL key: sequence, checksum version (first-appearance rank) and change flag.
WITH f AS (
  SELECT DISTINCT fetch_id, lower(url) AS url_key, fetched_at, sha256(body) AS checksum_sha256 FROM fetches WHERE body IS NOT NULL
), o AS (
  SELECT *, row_number() OVER (PARTITION BY url_key ORDER BY fetched_at, checksum_sha256, fetch_id) AS seq,
         lag(checksum_sha256) OVER (PARTITION BY url_key ORDER BY fetched_at, checksum_sha256, fetch_id) AS prev
  FROM f
), firsts AS (
  SELECT url_key, checksum_sha256, min(seq) AS first_seq FROM o GROUP BY 1, 2
), v AS (
  SELECT url_key, checksum_sha256, dense_rank() OVER (PARTITION BY url_key ORDER BY first_seq) AS version FROM firsts
)
SELECT o.url_key, o.seq::INT AS seq, o.fetch_id, o.checksum_sha256, v.version::INT AS version,
       (o.prev IS NOT NULL AND o.prev <> o.checksum_sha256) AS changed
FROM o JOIN v USING (url_key, checksum_sha256)
