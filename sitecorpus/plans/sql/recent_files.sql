-- The ten most recently modified files of the latest scan, with UTC ISO times.
WITH f AS (
  SELECT DISTINCT scan_id, root_path, rel_dir, name, mtime,
    CASE WHEN rel_dir = '' THEN name ELSE rel_dir || '/' || name END AS path
  FROM file_scans
  WHERE name IS NOT NULL
    AND scan_id = (SELECT max(scan_id) FROM file_scans)
    AND NOT list_has_any(string_split(rel_dir, '/'), ['.git', '.venv', '__pycache__', 'data', '.ruff_cache', '.pytest_cache'])
)
SELECT (row_number() OVER (ORDER BY mtime DESC NULLS LAST, path ASC))::INT AS rank, path,
       strftime(timezone('UTC', mtime), '%Y-%m-%dT%H:%M:%SZ') AS modified
FROM f ORDER BY mtime DESC NULLS LAST, path ASC LIMIT 10
