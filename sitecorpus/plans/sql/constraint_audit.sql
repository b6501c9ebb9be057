-- Rows breaking key, not-null, allowed-value, uniqueness and reference rules.
SELECT DISTINCT * FROM (
  SELECT 'listed_companies' AS table_name, 'primary_key' AS rule, company_id::VARCHAR AS row_id FROM listed_companies
    WHERE company_id IS NULL OR company_id IN (SELECT company_id FROM listed_companies GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'source_state', 'primary_key', source_id FROM source_state
    WHERE source_id IS NULL OR source_id IN (SELECT source_id FROM source_state GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'document_versions', 'primary_key', document_id FROM document_versions
    WHERE document_id IS NULL OR document_id IN (SELECT document_id FROM document_versions GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'figures', 'primary_key', figure_id FROM figures
    WHERE figure_id IS NULL OR figure_id IN (SELECT figure_id FROM figures GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'listed_companies', 'not_null:name', company_id::VARCHAR FROM listed_companies WHERE name IS NULL
  UNION ALL SELECT 'source_state', 'not_null:url', source_id FROM source_state WHERE url IS NULL
  UNION ALL SELECT 'source_state', 'enum:source_type', source_id FROM source_state
    WHERE source_type IS NOT NULL AND source_type NOT IN ('html', 'pdf', 'image', 'sitemap')
  UNION ALL SELECT 'document_versions', 'enum:doc_type', document_id FROM document_versions
    WHERE doc_type IS NOT NULL AND doc_type NOT IN ('about', 'press', 'report', 'interim', 'governance', 'unknown')
  UNION ALL SELECT 'source_state', 'unique:url', source_id FROM source_state
    WHERE url IS NOT NULL AND lower(url) IN (SELECT lower(url) FROM source_state WHERE url IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'source_state', 'unique:company_id,url', s.source_id FROM source_state s
    JOIN (SELECT company_id, url FROM source_state WHERE company_id IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) k
      ON s.company_id = k.company_id AND s.url = k.url
  UNION ALL SELECT 'document_versions', 'unique:source_id,checksum_sha256', d.document_id FROM document_versions d
    JOIN (SELECT source_id, checksum_sha256 FROM document_versions WHERE source_id IS NOT NULL AND checksum_sha256 IS NOT NULL
          GROUP BY 1, 2 HAVING count(*) > 1) k ON d.source_id = k.source_id AND d.checksum_sha256 = k.checksum_sha256
  UNION ALL SELECT 'source_state', 'foreign_key:company_id', source_id FROM source_state
    WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM listed_companies WHERE company_id IS NOT NULL)
  UNION ALL SELECT 'document_versions', 'foreign_key:source_id', document_id FROM document_versions
    WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM source_state WHERE source_id IS NOT NULL)
  UNION ALL SELECT 'figures', 'foreign_key:document_id', figure_id FROM figures
    WHERE document_id IS NOT NULL AND document_id NOT IN (SELECT document_id FROM document_versions WHERE document_id IS NOT NULL)
)
