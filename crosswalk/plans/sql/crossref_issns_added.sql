-- Export ISSNs the sync adds.
SELECT DISTINCT e.issn, EXISTS (SELECT 1 FROM crossref_issn k WHERE upper(k.issn) = upper(e.issn)) AS upper_known
FROM crossref_issn_export e
WHERE e.issn IS NOT NULL AND e.issn NOT IN (SELECT issn FROM crossref_issn WHERE issn IS NOT NULL)
