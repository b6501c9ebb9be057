-- Current document per stored source: the one matching its checksum, else the newest.
WITH d AS (
  SELECT s.source_id, d.document_id, d.created_at,
         row_number() OVER (PARTITION BY s.source_id
                            ORDER BY CASE WHEN s.checksum_sha256 IS NOT NULL AND d.checksum_sha256 = s.checksum_sha256 THEN 0 ELSE 1 END,
                                     d.created_at DESC NULLS LAST, d.document_id) AS rn
  FROM source_state s JOIN document_versions d ON d.source_id = s.source_id
)
SELECT s.source_id, d.document_id, d.created_at
FROM source_state s LEFT JOIN d ON d.source_id = s.source_id AND d.rn = 1
