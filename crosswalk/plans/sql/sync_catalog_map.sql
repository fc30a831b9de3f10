-- The rebuilt catalog map, maxima taken independently as text.
WITH recs AS (
  SELECT page_no, unnest(json_transform(body, '{"results":[{"id":"VARCHAR","issn_l":"VARCHAR","issns":["VARCHAR"]}]}').results) AS r
  FROM catalog_pages),
records AS (SELECT page_no, r.id AS catalog_id, r.issn_l AS issn_l, r.issns AS issns FROM recs),
cclaims AS (SELECT unnest(issns) AS issn, issn_l, catalog_id FROM records),
cmap AS (SELECT issn, max(issn_l) AS issn_l, max(catalog_id) AS catalog_id FROM cclaims GROUP BY issn)
SELECT issn, issn_l, catalog_id FROM cmap
