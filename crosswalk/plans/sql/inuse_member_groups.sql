-- In-use pairs grouped by ISSN-L, repeats and NULL ISSNs kept.
SELECT issn_l, list(issn ORDER BY issn NULLS LAST) AS issns, count(*) AS n_rows
FROM inuse_pairs WHERE issn_l IS NOT NULL GROUP BY issn_l
