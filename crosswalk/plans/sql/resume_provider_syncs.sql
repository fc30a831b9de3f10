-- Journal lists after the second database's sync and then the catalog API's.
WITH smap AS (
  SELECT issn, max(issn_l) AS issn_l
  FROM (SELECT unnest(json_transform(s.issns, '["VARCHAR"]')) AS issn, s.issn AS issn_l
        FROM source_journal s WHERE s.merge_into_id IS NULL) GROUP BY issn),
sg AS (SELECT issn_l, list(issn ORDER BY issn NULLS LAST) AS l FROM smap GROUP BY issn_l),
after_source AS (
  SELECT coalesce(j.issn_l, sg.issn_l) AS issn_l, CASE WHEN sg.issn_l IS NOT NULL THEN sg.l ELSE j.issns END AS issns,
         j.title, j.publisher, j.api_raw_crossref, j.api_raw_issn
  FROM journal j FULL JOIN sg ON sg.issn_l = j.issn_l),
recs AS (
  SELECT unnest(json_transform(body, '{"results":[{"id":"VARCHAR","issn_l":"VARCHAR","issns":["VARCHAR"]}]}').results) AS rec
  FROM catalog_pages),
cmap AS (
  SELECT issn, max(issn_l) AS issn_l
  FROM (SELECT unnest(rec.issns) AS issn, rec.issn_l AS issn_l FROM recs) GROUP BY issn),
cg AS (SELECT issn_l, list(issn ORDER BY issn NULLS LAST) AS l FROM cmap GROUP BY issn_l)
SELECT coalesce(j.issn_l, cg.issn_l) AS issn_l, CASE WHEN cg.issn_l IS NOT NULL THEN cg.l ELSE j.issns END AS issns,
       j.title, j.publisher, j.api_raw_crossref, j.api_raw_issn
FROM after_source j FULL JOIN cg ON cg.issn_l = j.issn_l
