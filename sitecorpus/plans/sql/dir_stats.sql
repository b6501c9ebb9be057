-- Files, bytes and lines per top-level folder of the latest scan, largest first.
WITH f AS (
  SELECT DISTINCT scan_id, root_path, rel_dir, name, size_bytes, line_count
  FROM file_scans
  WHERE name IS NOT NULL
    AND scan_id = (SELECT max(scan_id) FROM file_scans)
    AND NOT list_has_any(string_split(rel_dir, '/'), ['.git', '.venv', '__pycache__', 'data', '.ruff_cache', '.pytest_cache'])
), g AS (
  SELECT CASE WHEN rel_dir = '' THEN name ELSE split_part(rel_dir, '/', 1) END AS "group",
         count(*)::BIGINT AS files, coalesce(sum(size_bytes), 0)::BIGINT AS bytes,
         coalesce(sum(coalesce(line_count, 0)), 0)::BIGINT AS lines
  FROM f GROUP BY 1
)
SELECT "group", files, bytes, lines, (row_number() OVER (ORDER BY bytes DESC, "group" ASC))::INT AS rank FROM g
