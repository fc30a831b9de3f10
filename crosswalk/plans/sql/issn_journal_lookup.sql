-- Each known Crossref ISSN resolved to its journal through the main map.
SELECT k.issn, c.issn_l, j.issn_l IS NOT NULL AS in_journal, j.title, j.publisher,
       coalesce(list_contains(j.issns, k.issn), false) AS listed
FROM crossref_issn k LEFT JOIN issnl_current c ON c.issn = k.issn
LEFT JOIN journal j ON j.issn_l = c.issn_l
