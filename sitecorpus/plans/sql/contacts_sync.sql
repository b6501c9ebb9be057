-- Curated contacts: one row per document, email and phone digits; people, then emails, then phones win.
WITH flat AS (
  SELECT document_id, 0 AS rk, i AS pos, 'people' AS source, p.name AS name, p.role AS role, p.email AS email,
         NULL AS phone_raw, '' AS phone_digits
  FROM (SELECT document_id, unnest(contacts.people) AS p, generate_subscripts(contacts.people, 1) AS i FROM document_versions)
  UNION ALL
  SELECT document_id, 1, i, 'emails', NULL, NULL, e, NULL, ''
  FROM (SELECT document_id, unnest(contacts.emails) AS e, generate_subscripts(contacts.emails, 1) AS i FROM document_versions)
  UNION ALL
  SELECT document_id, 2, i, 'phones', NULL, NULL, NULL, ph, regexp_replace(ph, '[^0-9]', '', 'g')
  FROM (SELECT document_id, unnest(contacts.phones) AS ph, generate_subscripts(contacts.phones, 1) AS i FROM document_versions)
), keyed AS (
  SELECT *, coalesce(email, '') AS email_norm, phone_digits AS phone_norm,
         row_number() OVER (PARTITION BY document_id, coalesce(email, ''), phone_digits ORDER BY rk, pos) AS rn
  FROM flat
)
SELECT document_id, name, role, email, phone_raw, phone_digits, email_norm, phone_norm, source FROM keyed WHERE rn = 1
