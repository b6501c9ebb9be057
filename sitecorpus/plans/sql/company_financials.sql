-- The value of every metric and period of each company in the newest document that states it.
WITH d AS (
  SELECT company_id, regexp_replace(regexp_extract(regexp_replace(lower(trim(website_url)), '^[a-z][a-z0-9+.-]*://', ''), '^([^/?#:]*)', 1), '^www\.', '') AS domain
  FROM listed_companies
), owners AS (
  SELECT source_id, company_id FROM source_state WHERE company_id IS NOT NULL
  UNION
  SELECT source_id, d.company_id FROM (
    SELECT source_id, regexp_extract(lower(url), '^[a-z][a-z0-9+.-]*://([^/?#:]*)', 1) AS host FROM source_state WHERE company_id IS NULL
  ) JOIN d ON d.domain <> '' AND (host = domain OR ends_with(host, '.' || domain))
), f AS (
  SELECT DISTINCT company_id, lower(trim(metric_key)) AS metric,
         CASE WHEN period_start IS NOT NULL THEN least(period_start, period_end) END AS period_start,
         greatest(coalesce(period_start, period_end), period_end) AS period_end, upper(trim(currency)) AS currency,
         value_num, unit_raw, document_id, figure_id, created_at
  FROM figures JOIN document_versions USING (document_id) JOIN owners USING (source_id)
  WHERE metric_key IS NOT NULL AND period_end IS NOT NULL AND value_num IS NOT NULL
)
SELECT company_id, metric, period_start, period_end, currency, value_num, unit_raw, document_id,
       count(*) OVER (PARTITION BY company_id, metric, period_start, period_end, currency) AS figures
FROM f
QUALIFY row_number() OVER (PARTITION BY company_id, metric, period_start, period_end, currency
                           ORDER BY created_at DESC, document_id, figure_id) = 1
