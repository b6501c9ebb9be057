-- Documents whose title and text contain both 'utdelning' and 'kvartalet', with total occurrences.
WITH t AS (
  SELECT document_id, unnest(regexp_extract_all(lower(concat_ws(' ', title, text_plain)), '[\p{L}\p{Nd}]+')) AS tok
  FROM document_versions
)
SELECT document_id, count(*)::BIGINT AS hits
FROM t WHERE tok IN ('utdelning', 'kvartalet')
GROUP BY document_id HAVING count(DISTINCT tok) = 2
