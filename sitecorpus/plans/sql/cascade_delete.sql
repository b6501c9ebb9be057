-- Rows removed with the sources whose status is 404 or 410: sources, their documents, those documents' figures.
WITH s AS (SELECT DISTINCT source_id FROM source_state WHERE http_status IN (404, 410)),
d AS (SELECT DISTINCT document_id FROM document_versions WHERE source_id IN (SELECT source_id FROM s))
SELECT DISTINCT 'source_state' AS table_name, source_id AS row_id FROM s
UNION SELECT 'document_versions', document_id FROM d
UNION SELECT DISTINCT 'figures', figure_id FROM figures WHERE document_id IN (SELECT document_id FROM d)
