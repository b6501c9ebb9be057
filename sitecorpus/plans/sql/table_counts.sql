-- Row counts of the main corpus tables; there is no asset table, so its count is NULL.
SELECT 'source' AS table_name, count(*)::BIGINT AS row_count FROM source_state
UNION ALL SELECT 'document', count(*)::BIGINT FROM document_versions
UNION ALL SELECT 'asset', NULL::BIGINT
UNION ALL SELECT 'figure', count(*)::BIGINT FROM figures
