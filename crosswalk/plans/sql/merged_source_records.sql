-- Merged records, their targets and the ISSNs lost by the merge.
WITH claims AS (
  SELECT unnest(json_transform(s.issns, '["VARCHAR"]')) AS issn, s.issn AS issn_l, s.journal_id
  FROM source_journal s WHERE s.merge_into_id IS NULL),
m AS (SELECT * FROM source_journal WHERE merge_into_id IS NOT NULL),
e AS (SELECT journal_id, unnest(json_transform(issns, '["VARCHAR"]')) AS issn FROM m),
lost AS (SELECT journal_id, list(DISTINCT issn ORDER BY issn) AS l FROM e
         WHERE issn IS NOT NULL AND issn NOT IN (SELECT issn FROM claims WHERE issn IS NOT NULL)
         GROUP BY journal_id)
SELECT m.journal_id, m.merge_into_id, t.journal_id IS NOT NULL AS target_exists,
       coalesce(t.merge_into_id IS NOT NULL, false) AS target_merged,
       coalesce(lost.l, CAST([] AS VARCHAR[])) AS lost_issns
FROM m LEFT JOIN source_journal t ON t.journal_id = m.merge_into_id
LEFT JOIN lost ON lost.journal_id = m.journal_id
