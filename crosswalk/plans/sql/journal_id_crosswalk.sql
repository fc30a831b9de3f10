-- Journals and provider ids linked through shared ISSNs.
WITH claims AS (
  SELECT unnest(json_transform(s.issns, '["VARCHAR"]')) AS issn, s.issn AS issn_l, s.journal_id
  FROM source_journal s WHERE s.merge_into_id IS NULL),
recs AS (
  SELECT unnest(json_transform(body, '{"results":[{"id":"VARCHAR","issn_l":"VARCHAR","issns":["VARCHAR"]}]}').results) AS r
  FROM catalog_pages),
cclaims AS (SELECT unnest(r.issns) AS issn, r.issn_l AS issn_l, r.id AS id FROM recs),
ids AS (
  SELECT issn, 'source' AS provider, CAST(max(journal_id) AS VARCHAR) AS provider_id, max(issn_l) AS given FROM claims GROUP BY issn
  UNION ALL SELECT issn, 'catalog', max(id), max(issn_l) FROM cclaims GROUP BY issn),
members AS (
  SELECT issn_l, issn_l AS issn FROM journal UNION SELECT issn_l, unnest(issns) FROM journal),
links AS (
  SELECT m.issn_l, provider, provider_id, count(*) AS n_issns, bool_or(coalesce(given = m.issn_l, false)) AS same_issn_l
  FROM members m JOIN ids ON ids.issn = m.issn WHERE provider_id IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY provider, provider_id) AS n_journals FROM links
