-- Journals after the membership pass whose record is missing or whose newest fetch failed, per source.
WITH members AS (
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
LEFT JOIN mp ON mp.issn_l = k.issn_l),
wanted AS (
  SELECT issn_l, 'crossref' AS source, api_raw_crossref IS NOT NULL AS stored FROM members
  UNION ALL SELECT issn_l, 'issn', api_raw_issn IS NOT NULL FROM members),
tried AS (
  SELECT issn_l, source, bool_or(http_status = 200 AND payload IS NOT NULL) AS fetched, max(fetched_at) AS last_tried_at,
         arg_max(http_status = 200 AND payload IS NOT NULL, (fetched_at, fetch_id)) AS last_ok
  FROM journal_payloads GROUP BY issn_l, source)
SELECT * FROM (
  SELECT w.issn_l, w.source,
         CASE WHEN NOT stored AND NOT coalesce(fetched, false) THEN 'missing' WHEN NOT last_ok THEN 'retry' END AS reason,
         last_tried_at
  FROM wanted w LEFT JOIN tried t ON t.issn_l = w.issn_l AND t.source = w.source)
WHERE reason IS NOT NULL
