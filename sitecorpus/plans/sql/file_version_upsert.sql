-- What each listed file does to its version history per scan.
WITH seq AS (
  SELECT root, scan_id, row_number() OVER (PARTITION BY root ORDER BY scan_id) AS scan_no
  FROM (SELECT DISTINCT regexp_replace(root_path, '/+$', '') AS root, scan_id FROM file_scans)
), l AS (
  SELECT DISTINCT ON (root, scan_id, rel_dir, name) regexp_replace(root_path, '/+$', '') AS root, scan_id, rel_dir, name, size_bytes, mtime, checksum_sha256
  FROM file_scans WHERE name IS NOT NULL
), w AS (
  SELECT l.*, seq.scan_no,
    lag(seq.scan_no) OVER fw AS prev_no, lag(checksum_sha256) OVER fw AS prev_sum,
    lag(size_bytes) OVER fw AS prev_size, lag(mtime) OVER fw AS prev_mtime
  FROM l JOIN seq USING (root, scan_id)
  WINDOW fw AS (PARTITION BY l.root, rel_dir, name ORDER BY seq.scan_no)
), a AS (
  SELECT *, CASE
    WHEN prev_no IS NULL THEN 'new'
    WHEN prev_no = scan_no - 1 THEN CASE
      WHEN checksum_sha256 IS NOT DISTINCT FROM prev_sum THEN
        CASE WHEN size_bytes IS NOT DISTINCT FROM prev_size AND mtime IS NOT DISTINCT FROM prev_mtime THEN 'unchanged' ELSE 'touched' END
      ELSE 'new_version' END
    ELSE 'restored' END AS action
  FROM w
)
SELECT scan_id, rel_dir, name, action,
  (sum(CASE WHEN action IN ('new', 'new_version', 'restored') THEN 1 ELSE 0 END)
     OVER (PARTITION BY root, rel_dir, name ORDER BY scan_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INT AS version_num
FROM a
