-- One row per ISSN-L of the main map with its sorted member ISSNs.
SELECT issn_l, list(issn ORDER BY issn) AS issns, CAST(count(*) AS INTEGER) AS n_issns
FROM issnl_current WHERE issn_l IS NOT NULL GROUP BY issn_l
