-- ISSNs counted by which maps know them and whether they agree.
WITH claims AS (
  SELECT unnest(json_transform(s.issns, '["VARCHAR"]')) AS issn, s.issn AS issn_l, s.journal_id
  FROM source_journal s WHERE s.merge_into_id IS NULL),
smap AS (SELECT issn, max(issn_l) AS issn_l, max(journal_id) AS journal_id FROM claims GROUP BY issn),
recs AS (
  SELECT page_no, unnest(json_transform(body, '{"results":[{"id":"VARCHAR","issn_l":"VARCHAR","issns":["VARCHAR"]}]}').results) AS r
  FROM catalog_pages),
records AS (SELECT page_no, r.id AS catalog_id, r.issn_l AS issn_l, r.issns AS issns FROM recs),
cclaims AS (SELECT unnest(issns) AS issn, issn_l, catalog_id FROM records),
cmap AS (SELECT issn, max(issn_l) AS issn_l, max(catalog_id) AS catalog_id FROM cclaims GROUP BY issn),
allm AS (SELECT issn, issn_l, 'main' AS m FROM issnl_current
         UNION ALL SELECT issn, issn_l, 'source' FROM smap
         UNION ALL SELECT issn, issn_l, 'catalog' FROM cmap),
agr AS (
  SELECT issn,
         max(issn_l) FILTER (WHERE m = 'main') AS main_issn_l,
         max(issn_l) FILTER (WHERE m = 'source') AS source_issn_l,
         max(issn_l) FILTER (WHERE m = 'catalog') AS catalog_issn_l,
         CAST(count(*) AS INTEGER) AS n_maps,
         count(issn_l) >= 2 AND min(issn_l) = max(issn_l) AS agree,
         bool_or(m = 'main') AS in_main, bool_or(m = 'source') AS in_source, bool_or(m = 'catalog') AS in_catalog
  FROM allm GROUP BY issn)
SELECT in_main, in_source, in_catalog, agree, count(*) AS n_issns FROM agr GROUP BY ALL
