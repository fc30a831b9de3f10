-- The medium of each ISSN by the stored Crossref and registry records.
WITH c AS (
  SELECT unnest(json_transform(api_raw_crossref, '{"message":{"issn-type":[{"value":"VARCHAR","type":"VARCHAR"}]}}').message."issn-type") AS i
  FROM journal),
n AS (
  SELECT unnest(CAST(json_extract(api_raw_issn, '$."@graph"') AS JSON[])) AS n FROM journal WHERE json_type(api_raw_issn, '$."@graph"') = 'ARRAY'),
r AS (SELECT json_extract_string(n, '$."@id"') AS id, json_extract_string(n, '$.format') AS f FROM n),
e AS (
  SELECT i.value AS issn, 'c' AS s, i.type AS m FROM c WHERE i.type IN ('print', 'electronic') AND i.value IS NOT NULL
  UNION ALL
  SELECT substr(id, 15), 'r', CASE f WHEN 'vocabularies/medium#Print' THEN 'print' ELSE 'electronic' END
  FROM r WHERE starts_with(id, 'resource/ISSN/') AND length(id) > 14 AND NOT contains(id, '#')
    AND f IN ('vocabularies/medium#Print', 'vocabularies/medium#Online'))
SELECT issn,
       CASE count(DISTINCT m) FILTER (WHERE s = 'c') WHEN 0 THEN NULL WHEN 1 THEN min(m) FILTER (WHERE s = 'c') ELSE 'mixed' END AS crossref_medium,
       CASE count(DISTINCT m) FILTER (WHERE s = 'r') WHEN 0 THEN NULL WHEN 1 THEN min(m) FILTER (WHERE s = 'r') ELSE 'mixed' END AS registry_medium,
       CASE count(DISTINCT m) WHEN 1 THEN min(m) ELSE 'mixed' END AS medium
FROM e GROUP BY issn
