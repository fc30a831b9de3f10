-- Journals with stored and newly fetched records, per source.
WITH u AS (SELECT DISTINCT issn_l, source FROM journal_payloads WHERE http_status = 200 AND payload IS NOT NULL),
s AS (SELECT 'crossref' AS source, j.api_raw_crossref IS NOT NULL AS stored,
             EXISTS (SELECT 1 FROM u WHERE u.issn_l = j.issn_l AND u.source = 'crossref') AS fetched FROM journal j
      UNION ALL
      SELECT 'issn', j.api_raw_issn IS NOT NULL,
             EXISTS (SELECT 1 FROM u WHERE u.issn_l = j.issn_l AND u.source = 'issn') FROM journal j)
SELECT source, count(*) AS n_journals, count(*) FILTER (WHERE stored) AS n_stored,
       count(*) FILTER (WHERE fetched) AS n_fetched, count(*) FILTER (WHERE stored OR fetched) AS n_either
FROM s GROUP BY source
