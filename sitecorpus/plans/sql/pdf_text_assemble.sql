-- Text of every decoded PDF: its non-blank first two pages joined by a blank line, trimmed at both ends.
SELECT fetch_id,
  coalesce(regexp_replace(array_to_string(list_filter(coalesce(pages, [])[1:2], lambda x: x IS NOT NULL AND regexp_replace(x, '^\s+|\s+$', '', 'g') <> ''), chr(10) || chr(10)), '^\s+|\s+$', '', 'g'), '') AS text
FROM pdf_decoded
