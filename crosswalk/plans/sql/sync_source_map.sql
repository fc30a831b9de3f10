-- The rebuilt second-database map, maxima taken independently.
WITH claims AS (
  SELECT unnest(json_transform(s.issns, '["VARCHAR"]')) AS issn, s.issn AS issn_l, s.journal_id
  FROM source_journal s WHERE s.merge_into_id IS NULL),
smap AS (SELECT issn, max(issn_l) AS issn_l, max(journal_id) AS journal_id FROM claims GROUP BY issn)
SELECT issn, issn_l, journal_id FROM smap
