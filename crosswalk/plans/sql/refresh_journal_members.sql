-- Journal lists after the in-use pass and the full-map pass.
WITH use AS (SELECT issn_l, list(issn ORDER BY issn NULLS LAST) AS l FROM inuse_pairs
             WHERE issn_l IS NOT NULL GROUP BY issn_l),
     mp AS (SELECT issn_l, list(issn ORDER BY issn NULLS LAST) AS l FROM issnl_current
            WHERE issn_l IS NOT NULL GROUP BY issn_l),
     k AS (SELECT issn_l FROM journal UNION SELECT issn_l FROM use)
SELECT k.issn_l,
       CASE WHEN mp.issn_l IS NOT NULL THEN mp.l WHEN use.issn_l IS NOT NULL THEN use.l
            ELSE j.issns END AS issns,
       j.title, j.publisher, j.api_raw_crossref, j.api_raw_issn
FROM k LEFT JOIN journal j ON j.issn_l = k.issn_l
LEFT JOIN use ON use.issn_l = k.issn_l
LEFT JOIN mp ON mp.issn_l = k.issn_l
