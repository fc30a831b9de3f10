-- Malformed ISSN texts per origin.
WITH claims AS (
  SELECT unnest(json_transform(s.issns, '["VARCHAR"]')) AS issn, s.issn AS issn_l, s.journal_id
  FROM source_journal s WHERE s.merge_into_id IS NULL),
recs AS (
  SELECT page_no, unnest(json_transform(body, '{"results":[{"id":"VARCHAR","issn_l":"VARCHAR","issns":["VARCHAR"]}]}').results) AS r
  FROM catalog_pages),
records AS (SELECT page_no, r.id AS catalog_id, r.issn_l AS issn_l, r.issns AS issns FROM recs),
v AS (SELECT 'issnl_feed.issn' AS origin, issn AS value FROM issnl_feed
      UNION ALL SELECT 'issnl_feed.issn_l', issn_l FROM issnl_feed
      UNION ALL SELECT 'inuse_pairs.issn', issn FROM inuse_pairs
      UNION ALL SELECT 'inuse_pairs.issn_l', issn_l FROM inuse_pairs
      UNION ALL SELECT 'crossref_issn_export.issn', issn FROM crossref_issn_export
      UNION ALL SELECT 'source_journal.issns', issn FROM claims
      UNION ALL SELECT 'catalog_pages.issns', unnest(issns) FROM records),
c AS (SELECT origin, value,
             CASE WHEN NOT regexp_full_match(value, '[0-9]{4}-[0-9]{3}[0-9X]') THEN 'pattern'
                  WHEN substr(value, 9, 1) <> (
                    SELECT CASE WHEN x = 10 THEN 'X' ELSE CAST(x AS VARCHAR) END FROM (SELECT (11 - (
                      CAST(substr(value,1,1) AS INT)*8 + CAST(substr(value,2,1) AS INT)*7 + CAST(substr(value,3,1) AS INT)*6 +
                      CAST(substr(value,4,1) AS INT)*5 + CAST(substr(value,6,1) AS INT)*4 + CAST(substr(value,7,1) AS INT)*3 +
                      CAST(substr(value,8,1) AS INT)*2) % 11) % 11 AS x)) THEN 'check' END AS problem
      FROM v WHERE value IS NOT NULL)
SELECT origin, value, problem, count(*) AS n FROM c WHERE problem IS NOT NULL GROUP BY ALL
