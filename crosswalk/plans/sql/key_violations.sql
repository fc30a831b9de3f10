-- NULL or repeated keys of the keyed inputs.
SELECT 'issnl_feed' AS table_name, issn AS key_value, count(*) AS n FROM issnl_feed GROUP BY issn HAVING issn IS NULL OR count(*) > 1
UNION ALL SELECT 'issnl_manual', issn, count(*) FROM issnl_manual GROUP BY issn HAVING issn IS NULL OR count(*) > 1
UNION ALL SELECT 'journal_manual', issn_l, count(*) FROM journal_manual GROUP BY issn_l HAVING issn_l IS NULL OR count(*) > 1
UNION ALL SELECT 'crossref_issn_export', issn, count(*) FROM crossref_issn_export GROUP BY issn HAVING issn IS NULL OR count(*) > 1
