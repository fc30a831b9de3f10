-- ISSNs listed under two or more journals.
WITH x AS (SELECT DISTINCT issn_l, unnest(issns) AS issn FROM journal)
SELECT issn, count(*) AS n_journals, list(issn_l ORDER BY issn_l) AS journals
FROM x WHERE issn IS NOT NULL GROUP BY issn HAVING count(*) >= 2
