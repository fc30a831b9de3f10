-- Crossref titles and publishers that cleaning changes.
WITH c AS (
  SELECT issn_l,
         trim(json_extract_string(api_raw_crossref, '$.message.title'), ' ') AS c_title,
         trim(json_extract_string(api_raw_crossref, '$.message.publisher'), ' ') AS c_publisher
  FROM journal),
f AS (SELECT issn_l, 'title' AS field, c_title AS raw FROM c
      UNION ALL SELECT issn_l, 'publisher', c_publisher FROM c)
SELECT issn_l, field, raw, cleaned FROM (
  SELECT *, regexp_replace(trim(raw, '"'), '[\x00-\x1F\x7F-\x9F]', '', 'g') AS cleaned FROM f)
WHERE raw IS NOT NULL AND raw <> cleaned
