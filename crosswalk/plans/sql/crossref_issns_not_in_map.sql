-- Synced Crossref ISSNs the main map does not know.
WITH s AS (SELECT issn FROM crossref_issn UNION SELECT issn FROM crossref_issn_export WHERE issn IS NOT NULL)
SELECT s.issn, EXISTS (SELECT 1 FROM issnl_current c WHERE upper(c.issn) = upper(s.issn)) AS case_variant_in_map
FROM s WHERE NOT EXISTS (SELECT 1 FROM issnl_current c WHERE c.issn = s.issn)
