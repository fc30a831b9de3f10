-- The CSV export reads back to exactly the main map.
SELECT issn, issn_l FROM issnl_current
