-- Stored nested contacts as flat rows labelled people, emails or phones.
SELECT document_id, 'people' AS source, (i - 1)::INT AS pos, p.name AS name, p.role AS role, p.email AS email,
       p.phone AS phone_raw, coalesce(regexp_replace(p.phone, '[^0-9]', '', 'g'), '') AS phone_digits
FROM (SELECT document_id, unnest(contacts.people) AS p, generate_subscripts(contacts.people, 1) AS i FROM document_versions)
UNION ALL
SELECT document_id, 'emails', (i - 1)::INT, NULL, NULL, e, NULL, NULL
FROM (SELECT document_id, unnest(contacts.emails) AS e, generate_subscripts(contacts.emails, 1) AS i FROM document_versions)
UNION ALL
SELECT document_id, 'phones', (i - 1)::INT, NULL, NULL, NULL, ph, regexp_replace(ph, '[^0-9]', '', 'g')
FROM (SELECT document_id, unnest(contacts.phones) AS ph, generate_subscripts(contacts.phones, 1) AS i FROM document_versions)
