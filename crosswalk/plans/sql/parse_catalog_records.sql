-- Typed records of every fetched catalog page.
WITH recs AS (
  SELECT page_no, unnest(json_transform(body, '{"results":[{"id":"VARCHAR","issn_l":"VARCHAR","issns":["VARCHAR"]}]}').results) AS r
  FROM catalog_pages),
records AS (SELECT page_no, r.id AS catalog_id, r.issn_l AS issn_l, r.issns AS issns FROM recs)
SELECT page_no, catalog_id, issn_l, issns FROM records
