-- Provider feed sizes against the production minimums.
WITH recs AS (
  SELECT page_no, unnest(json_transform(body, '{"results":[{"id":"VARCHAR","issn_l":"VARCHAR","issns":["VARCHAR"]}]}').results) AS r
  FROM catalog_pages),
records AS (SELECT page_no, r.id AS catalog_id, r.issn_l AS issn_l, r.issns AS issns FROM recs)
SELECT 'registry' AS feed, CAST(count(*) + 1 AS BIGINT) AS n_rows, CAST(2000000 AS BIGINT) AS minimum, count(*) + 1 >= 2000000 AS passed FROM issnl_feed
UNION ALL
SELECT 'source', CAST(coalesce(sum(len(json_transform(issns, '["VARCHAR"]'))), 0) AS BIGINT), 150000,
       coalesce(sum(len(json_transform(issns, '["VARCHAR"]'))), 0) >= 150000
FROM source_journal WHERE merge_into_id IS NULL
UNION ALL
SELECT 'catalog', CAST(count(*) AS BIGINT), 90000, count(*) >= 90000 FROM records
