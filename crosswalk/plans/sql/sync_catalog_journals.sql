-- Journal lists after upserting the rebuilt catalog map.
WITH recs AS (
  SELECT page_no, unnest(json_transform(body, '{"results":[{"id":"VARCHAR","issn_l":"VARCHAR","issns":["VARCHAR"]}]}').results) AS r
  FROM catalog_pages),
records AS (SELECT page_no, r.id AS catalog_id, r.issn_l AS issn_l, r.issns AS issns FROM recs),
cclaims AS (SELECT unnest(issns) AS issn, issn_l, catalog_id FROM records),
cmap AS (SELECT issn, max(issn_l) AS issn_l, max(catalog_id) AS catalog_id FROM cclaims GROUP BY issn), g AS (SELECT issn_l, list(issn ORDER BY issn NULLS LAST) AS l FROM cmap GROUP BY issn_l),
k AS (SELECT issn_l FROM journal UNION SELECT issn_l FROM g)
SELECT k.issn_l, CASE WHEN g.issn_l IS NOT NULL THEN g.l ELSE j.issns END AS issns,
       j.title, j.publisher, j.api_raw_crossref, j.api_raw_issn
FROM k LEFT JOIN journal j ON j.issn_l = k.issn_l LEFT JOIN g ON g.issn_l = k.issn_l
