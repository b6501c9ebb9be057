-- Per company and month: fetches, distinct URLs, URLs first fetched that month, changed contents and failures.
WITH f AS (
  SELECT fetch_id, any_value(lower(url)) AS url_key, any_value(fetched_at) AS fetched_at, any_value(http_status) AS http_status,
         any_value(sha256(body)) AS checksum
  FROM fetches GROUP BY fetch_id
), o AS (
  SELECT *, lag(checksum) OVER (PARTITION BY url_key, checksum IS NULL ORDER BY fetched_at, checksum, fetch_id) AS prev,
         date_trunc('month', min(fetched_at) OVER (PARTITION BY url_key))::DATE AS first_month,
         date_trunc('month', fetched_at)::DATE AS month, regexp_extract(url_key, '^[a-z][a-z0-9+.-]*://([^/?#:]*)', 1) AS host
  FROM f
), d AS (
  SELECT company_id, regexp_replace(regexp_extract(regexp_replace(lower(trim(website_url)), '^[a-z][a-z0-9+.-]*://', ''), '^([^/?#:]*)', 1), '^www\.', '') AS domain
  FROM listed_companies
)
SELECT company_id, month, count(*) AS fetches, count(DISTINCT url_key) AS urls,
       count(DISTINCT url_key) FILTER (month = first_month) AS new_urls, count(*) FILTER (prev <> checksum) AS changed,
       count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed
FROM o JOIN d ON d.domain <> '' AND (host = domain OR ends_with(host, '.' || domain))
GROUP BY 1, 2
