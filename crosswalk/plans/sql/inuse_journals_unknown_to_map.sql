-- In-use ISSN-Ls that no main-map row points to.
WITH g AS (SELECT issn_l, list(issn ORDER BY issn NULLS LAST) AS issns FROM inuse_pairs
           WHERE issn_l IS NOT NULL GROUP BY issn_l)
SELECT g.issn_l, j.issn_l IS NULL AS new_journal, g.issns
FROM g LEFT JOIN journal j ON j.issn_l = g.issn_l
WHERE g.issn_l NOT IN (SELECT issn_l FROM issnl_current WHERE issn_l IS NOT NULL)
