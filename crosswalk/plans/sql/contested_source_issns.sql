-- ISSNs claimed by several unmerged records.
WITH claims AS (
  SELECT unnest(json_transform(s.issns, '["VARCHAR"]')) AS issn, s.issn AS issn_l, s.journal_id
  FROM source_journal s WHERE s.merge_into_id IS NULL),
g AS (SELECT issn, count(DISTINCT journal_id) AS n_records, count(DISTINCT issn_l) AS n_issn_l,
             max(issn_l) AS max_issn_l, max(journal_id) AS max_journal_id
      FROM claims GROUP BY issn HAVING count(DISTINCT journal_id) >= 2)
SELECT g.issn, n_records, n_issn_l, max_issn_l, max_journal_id,
       NOT EXISTS (SELECT 1 FROM claims c WHERE c.issn IS NOT DISTINCT FROM g.issn
                   AND c.issn_l IS NOT DISTINCT FROM g.max_issn_l
                   AND c.journal_id IS NOT DISTINCT FROM g.max_journal_id) AS split
FROM g
