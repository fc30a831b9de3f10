-- One claim per ISSN listed by an unmerged record of the second database.
WITH claims AS (
  SELECT unnest(json_transform(s.issns, '["VARCHAR"]')) AS issn, s.issn AS issn_l, s.journal_id
  FROM source_journal s WHERE s.merge_into_id IS NULL)
SELECT issn, issn_l, journal_id FROM claims
