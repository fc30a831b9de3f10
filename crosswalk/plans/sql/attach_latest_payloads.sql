-- Journals with their newest usable Crossref and registry records attached.
WITH u AS (SELECT DISTINCT * FROM journal_payloads WHERE http_status = 200 AND payload IS NOT NULL),
r AS (SELECT issn_l, source, payload,
             row_number() OVER (PARTITION BY issn_l, source ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM u),
l AS (SELECT * FROM r WHERE rn = 1)
SELECT j.issn_l, j.issns, j.title, j.publisher,
       coalesce(c.payload, j.api_raw_crossref) AS api_raw_crossref,
       coalesce(i.payload, j.api_raw_issn) AS api_raw_issn
FROM journal j
LEFT JOIN l c ON c.issn_l = j.issn_l AND c.source = 'crossref'
LEFT JOIN l i ON i.issn_l = j.issn_l AND i.source = 'issn'
