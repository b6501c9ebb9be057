-- The ten largest files of the latest scan.
WITH f AS (
  SELECT DISTINCT scan_id, root_path, rel_dir, name, size_bytes, checksum_sha256,
    CASE WHEN rel_dir = '' THEN name ELSE rel_dir || '/' || name END AS path
  FROM file_scans
  WHERE name IS NOT NULL
    AND scan_id = (SELECT max(scan_id) FROM file_scans)
    AND NOT list_has_any(string_split(rel_dir, '/'), ['.git', '.venv', '__pycache__', 'data', '.ruff_cache', '.pytest_cache'])
)
SELECT (row_number() OVER (ORDER BY size_bytes DESC NULLS LAST, path ASC))::INT AS rank, path, size_bytes, checksum_sha256
FROM f ORDER BY size_bytes DESC NULLS LAST, path ASC LIMIT 10
