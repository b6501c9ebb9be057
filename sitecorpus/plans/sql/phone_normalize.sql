-- Standard Swedish format of every distinct phone string in stored contacts.
WITH p AS (
  SELECT DISTINCT phone FROM (
    SELECT unnest(contacts.phones) AS phone FROM document_versions
    UNION ALL SELECT unnest(contacts.people).phone FROM document_versions
  ) WHERE phone IS NOT NULL
), r AS (
  SELECT phone, regexp_replace(phone, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS raw,
         regexp_replace(phone, '[^0-9]', '', 'g') AS d0
  FROM p
), n AS (
  SELECT phone, raw, CASE WHEN d0 LIKE '46%' AND d0 NOT LIKE '460%' THEN '0' || d0[3:] ELSE d0 END AS d FROM r
)
SELECT phone,
  CASE
    WHEN d NOT LIKE '0%' OR length(d) < 8 OR length(d) > 11 THEN raw
    WHEN d LIKE '07%' AND length(d) = 10 THEN d[1:3] || '-' || d[4:6] || ' ' || d[7:8] || ' ' || d[9:10]
    WHEN d LIKE '08%' AND length(d) IN (9, 10) THEN '08-' || d[3:5] || ' ' || d[6:7] || ' ' || d[8:]
    WHEN length(d) IN (10, 11) THEN d[1:3] || '-' || d[4:6] || ' ' || d[7:8] || ' ' || d[9:]
    ELSE raw
  END AS formatted
FROM n
