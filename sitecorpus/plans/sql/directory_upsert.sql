-- Directory tree of every location: every listed rel_dir, all its prefixes and the root.
WITH d AS (
  SELECT DISTINCT regexp_replace(root_path, '/+$', '') AS root_path, rel_dir, scanned_at FROM file_scans
), p AS (
  SELECT root_path, '' AS rel_path, scanned_at FROM d
  UNION ALL
  SELECT root_path, array_to_string(string_split(rel_dir, '/')[1:i], '/') AS rel_path, scanned_at
  FROM d, range(1, len(string_split(rel_dir, '/')) + 1) AS r(i)
  WHERE rel_dir <> ''
)
SELECT root_path, rel_path,
  CASE WHEN rel_path = '' THEN NULL WHEN strpos(rel_path, '/') = 0 THEN '' ELSE regexp_extract(rel_path, '^(.*)/[^/]*$', 1) END AS parent_rel_path,
  min(scanned_at) AS created_at, max(scanned_at) AS scanned_at
FROM p GROUP BY root_path, rel_path
