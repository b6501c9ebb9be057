-- The ten best documents of every distinct tag, by BM25 over title and text.
WITH texts AS (
  SELECT document_id, regexp_extract_all(lower(concat_ws(' ', title, text_plain)), '[\p{L}\p{Nd}]+') AS tokens
  FROM document_versions
), totals AS (
  SELECT count(*) AS docs, avg(len(tokens)) AS mean_length FROM texts
), counts AS (
  SELECT document_id, len(tokens) AS length, token, count(*) AS f
  FROM (SELECT document_id, tokens, unnest(tokens) AS token FROM texts) GROUP BY ALL
), holders AS (
  SELECT token, count(*) AS n FROM counts GROUP BY token
), searches AS (
  SELECT DISTINCT lower(trim(tag)) AS search FROM (SELECT unnest(tags) AS tag FROM document_versions) WHERE trim(tag) <> ''
), terms AS (
  SELECT DISTINCT search, unnest(regexp_extract_all(search, '[\p{L}\p{Nd}]+')) AS token FROM searches
), scores AS (
  SELECT search, document_id,
    round(sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)), 6) AS score
  FROM terms JOIN counts USING (token) JOIN holders USING (token) CROSS JOIN totals GROUP BY ALL
)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, document_id) AS INT) AS rank, document_id, score
FROM scores QUALIFY rank <= 10
