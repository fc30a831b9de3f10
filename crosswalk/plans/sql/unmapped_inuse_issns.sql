-- Distinct in-use pairs whose ISSN-L is NULL or unknown to the main map.
WITH p AS (SELECT issn, issn_l, count(*) AS n_rows FROM inuse_pairs GROUP BY ALL)
SELECT p.issn, p.issn_l,
       CASE WHEN p.issn_l IS NULL THEN 'null_issn_l' ELSE 'unknown_issn_l' END AS reason,
       p.n_rows,
       EXISTS (SELECT 1 FROM issnl_current c WHERE c.issn = p.issn) AS issn_in_map
FROM p
WHERE p.issn_l IS NULL
   OR NOT EXISTS (SELECT 1 FROM issnl_current c WHERE c.issn_l = p.issn_l)
