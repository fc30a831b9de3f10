-- The known Crossref ISSN set grown with the export.
SELECT issn FROM crossref_issn
UNION ALL
SELECT issn FROM crossref_issn_export WHERE issn NOT IN (SELECT issn FROM crossref_issn)
