-- Stored documents that are not one JSON value, or not of the shape their reader expects.
WITH docs AS (
  SELECT 'catalog_pages' AS table_name, 'body' AS column_name, CAST(page_no AS VARCHAR) AS row_key, 'page' AS kind, body AS d FROM catalog_pages
  UNION ALL SELECT 'source_journal', 'issns', CAST(journal_id AS VARCHAR), 'issns', issns FROM source_journal
  UNION ALL SELECT 'journal', 'api_raw_crossref', issn_l, 'crossref', api_raw_crossref FROM journal
  UNION ALL SELECT 'journal', 'api_raw_issn', issn_l, 'issn', api_raw_issn FROM journal
  UNION ALL SELECT DISTINCT 'journal_payloads', 'payload', CAST(fetch_id AS VARCHAR), source, payload
  FROM journal_payloads WHERE http_status = 200),
j AS (SELECT *, CASE WHEN json_valid(d) THEN CAST(d AS JSON) END AS v FROM docs WHERE d IS NOT NULL)
SELECT table_name, column_name, row_key, CASE WHEN v IS NULL THEN 'unreadable' ELSE 'shape' END AS problem
FROM j
WHERE v IS NULL OR NOT CASE kind
  WHEN 'page' THEN json_type(v) = 'OBJECT' AND (coalesce(json_type(v, '$.results'), 'NULL') = 'NULL' OR
    (json_type(v, '$.results') = 'ARRAY' AND len(list_filter(CAST(v->'$.results' AS JSON[]), lambda x: json_type(x) <> 'OBJECT')) = 0))
  WHEN 'issns' THEN json_type(v) = 'ARRAY' AND len(list_filter(CAST(v AS JSON[]), lambda x: coalesce(json_type(x), 'NULL') <> 'VARCHAR')) = 0
  WHEN 'crossref' THEN coalesce(json_type(v, '$.message') = 'OBJECT', false)
  ELSE coalesce(json_type(v, '$."@graph"') = 'ARRAY', false) END
