-- What the full refresh does to the journal table, column by column.
WITH nm AS (
  SELECT k.issn, CASE WHEN m.issn IS NOT NULL THEN m.issn_l WHEN f.issn IS NOT NULL THEN f.issn_l
                      ELSE c.issn_l END AS issn_l
  FROM (SELECT issn FROM issnl_current UNION SELECT issn FROM issnl_feed UNION SELECT issn FROM issnl_manual) k
  LEFT JOIN issnl_current c ON c.issn = k.issn LEFT JOIN issnl_feed f ON f.issn = k.issn
  LEFT JOIN issnl_manual m ON m.issn = k.issn),
use AS (SELECT issn_l, list(issn ORDER BY issn NULLS LAST) AS l FROM inuse_pairs WHERE issn_l IS NOT NULL GROUP BY issn_l),
mp AS (SELECT issn_l, list(issn ORDER BY issn NULLS LAST) AS l FROM nm WHERE issn_l IS NOT NULL GROUP BY issn_l),
k AS (SELECT issn_l FROM journal UNION SELECT issn_l FROM use),
j1 AS (
  SELECT k.issn_l,
         CASE WHEN mp.issn_l IS NOT NULL THEN mp.l WHEN use.issn_l IS NOT NULL THEN use.l ELSE j.issns END AS issns,
         j.title, j.publisher, j.api_raw_crossref, j.api_raw_issn
  FROM k LEFT JOIN journal j ON j.issn_l = k.issn_l LEFT JOIN use ON use.issn_l = k.issn_l
  LEFT JOIN mp ON mp.issn_l = k.issn_l),
u AS (SELECT DISTINCT * FROM journal_payloads WHERE http_status = 200 AND payload IS NOT NULL),
r AS (SELECT issn_l, source, payload,
             row_number() OVER (PARTITION BY issn_l, source ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM u),
l AS (SELECT * FROM r WHERE rn = 1),
journal2 AS (
  SELECT j.issn_l, j.issns, j.title, j.publisher,
         coalesce(c.payload, j.api_raw_crossref) AS api_raw_crossref,
         coalesce(i.payload, j.api_raw_issn) AS api_raw_issn
  FROM j1 j LEFT JOIN l c ON c.issn_l = j.issn_l AND c.source = 'crossref'
  LEFT JOIN l i ON i.issn_l = j.issn_l AND i.source = 'issn'),
c AS (
  SELECT issn_l,
         trim(json_extract_string(api_raw_crossref, '$.message.title'), ' ') AS c_title,
         trim(json_extract_string(api_raw_crossref, '$.message.publisher'), ' ') AS c_publisher
  FROM journal2),
nodes AS (
  SELECT issn_l, unnest(CAST(json_extract(api_raw_issn, '$."@graph"') AS JSON[])) AS n
  FROM journal2 WHERE json_type(api_raw_issn, '$."@graph"') = 'ARRAY'),
own AS (
  SELECT issn_l,
         CASE WHEN json_type(n, '$.mainTitle') = 'ARRAY' THEN json_extract_string(n, '$.mainTitle[0]')
              ELSE trim(CAST(json_extract(n, '$.mainTitle') AS VARCHAR), '"') END AS main_title,
         CASE WHEN json_type(n, '$.name') = 'ARRAY' THEN json_extract_string(n, '$.name[0]')
              ELSE trim(CAST(json_extract(n, '$.name') AS VARCHAR), '"') END AS name
  FROM nodes WHERE json_extract_string(n, '$."@id"') = 'resource/ISSN/' || issn_l),
i AS (SELECT issn_l, coalesce(min(main_title), min(name)) AS i_title FROM own GROUP BY issn_l),
res AS (
  SELECT j.issn_l, j.issns,
         coalesce(m.title, regexp_replace(trim(coalesce(c.c_title, i.i_title), '"'), '[\x00-\x1F\x7F-\x9F]', '', 'g')) AS title,
         coalesce(m.publisher, regexp_replace(trim(c.c_publisher, '"'), '[\x00-\x1F\x7F-\x9F]', '', 'g')) AS publisher,
         j.api_raw_crossref, j.api_raw_issn
  FROM journal2 j LEFT JOIN c ON c.issn_l = j.issn_l LEFT JOIN i ON i.issn_l = j.issn_l
  LEFT JOIN journal_manual m ON m.issn_l = j.issn_l),
after AS (SELECT * FROM res WHERE publisher IS NULL OR NOT contains(lower(publisher), 'crossref test')),
d AS (
  SELECT coalesce(b.issn_l, a.issn_l) AS issn_l,
         CASE WHEN b.issn_l IS NULL THEN 'inserted' WHEN a.issn_l IS NULL THEN 'deleted' ELSE 'changed' END AS change,
         b.issn_l IS NULL OR a.issn_l IS NULL OR list_sort(b.issns) IS DISTINCT FROM list_sort(a.issns) AS changed_issns,
         b.issn_l IS NULL OR a.issn_l IS NULL OR b.title IS DISTINCT FROM a.title AS changed_title,
         b.issn_l IS NULL OR a.issn_l IS NULL OR b.publisher IS DISTINCT FROM a.publisher AS changed_publisher,
         b.issn_l IS NULL OR a.issn_l IS NULL OR b.api_raw_crossref IS DISTINCT FROM a.api_raw_crossref AS changed_crossref,
         b.issn_l IS NULL OR a.issn_l IS NULL OR b.api_raw_issn IS DISTINCT FROM a.api_raw_issn AS changed_issn_record
  FROM journal b FULL JOIN after a ON a.issn_l = b.issn_l)
SELECT * FROM d WHERE changed_issns OR changed_title OR changed_publisher OR changed_crossref OR changed_issn_record
