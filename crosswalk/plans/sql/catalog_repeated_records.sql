-- Catalog records served more than once.
WITH recs AS (
  SELECT page_no, unnest(json_transform(body, '{"results":[{"id":"VARCHAR","issn_l":"VARCHAR","issns":["VARCHAR"]}]}').results) AS r
  FROM catalog_pages),
records AS (SELECT page_no, r.id AS catalog_id, r.issn_l AS issn_l, r.issns AS issns FROM recs)
SELECT catalog_id, count(*) AS n, list(DISTINCT page_no ORDER BY page_no) AS pages,
       count(DISTINCT {'l': issn_l, 's': issns}) = 1 AS identical
FROM records WHERE catalog_id IS NOT NULL GROUP BY catalog_id HAVING count(*) >= 2
