-- Journal lists after upserting the rebuilt second-database map.
WITH claims AS (
  SELECT unnest(json_transform(s.issns, '["VARCHAR"]')) AS issn, s.issn AS issn_l, s.journal_id
  FROM source_journal s WHERE s.merge_into_id IS NULL),
smap AS (SELECT issn, max(issn_l) AS issn_l, max(journal_id) AS journal_id FROM claims GROUP BY issn), g AS (SELECT issn_l, list(issn ORDER BY issn NULLS LAST) AS l FROM smap GROUP BY issn_l),
k AS (SELECT issn_l FROM journal UNION SELECT issn_l FROM g)
SELECT k.issn_l, CASE WHEN g.issn_l IS NOT NULL THEN g.l ELSE j.issns END AS issns,
       j.title, j.publisher, j.api_raw_crossref, j.api_raw_issn
FROM k LEFT JOIN journal j ON j.issn_l = k.issn_l LEFT JOIN g ON g.issn_l = k.issn_l
