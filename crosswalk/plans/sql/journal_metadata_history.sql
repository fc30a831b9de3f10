-- Title and publisher per journal and period, from the newest usable record of each source at every instant.
WITH u AS (SELECT DISTINCT ON (fetch_id) * FROM journal_payloads WHERE http_status = 200 AND payload IS NOT NULL),
best AS (
  SELECT issn_l, source, fetched_at, payload,
         row_number() OVER (PARTITION BY issn_l, source, fetched_at ORDER BY fetch_id DESC) AS rn FROM u),
ev AS (
  SELECT issn_l, fetched_at, max(payload) FILTER (WHERE source = 'crossref') AS cr, max(payload) FILTER (WHERE source = 'issn') AS reg
  FROM best WHERE rn = 1 GROUP BY ALL),
cur AS (
  SELECT issn_l, fetched_at, last_value(cr IGNORE NULLS) OVER w AS cr, last_value(reg IGNORE NULLS) OVER w AS reg
  FROM ev WINDOW w AS (PARTITION BY issn_l ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
nodes AS (
  SELECT issn_l, fetched_at, unnest(CAST(json_extract(reg, '$."@graph"') AS JSON[])) AS n
  FROM cur WHERE json_type(reg, '$."@graph"') = 'ARRAY'),
own AS (
  SELECT issn_l, fetched_at,
         CASE WHEN json_type(n, '$.mainTitle') = 'ARRAY' THEN json_extract_string(n, '$.mainTitle[0]')
              ELSE trim(CAST(json_extract(n, '$.mainTitle') AS VARCHAR), '"') END AS main_title,
         CASE WHEN json_type(n, '$.name') = 'ARRAY' THEN json_extract_string(n, '$.name[0]')
              ELSE trim(CAST(json_extract(n, '$.name') AS VARCHAR), '"') END AS name
  FROM nodes WHERE json_extract_string(n, '$."@id"') = 'resource/ISSN/' || issn_l),
i AS (SELECT issn_l, fetched_at, coalesce(min(main_title), min(name)) AS i_title FROM own GROUP BY ALL),
vals AS (
  SELECT c.issn_l, c.fetched_at,
         regexp_replace(trim(coalesce(trim(json_extract_string(cr, '$.message.title'), ' '), i_title), '"'),
                        '[\x00-\x1F\x7F-\x9F]', '', 'g') AS title,
         regexp_replace(trim(trim(json_extract_string(cr, '$.message.publisher'), ' '), '"'),
                        '[\x00-\x1F\x7F-\x9F]', '', 'g') AS publisher
  FROM cur c LEFT JOIN i ON i.issn_l = c.issn_l AND i.fetched_at = c.fetched_at),
marked AS (
  SELECT *, row_number() OVER w AS n, lag(title) OVER w AS t0, lag(publisher) OVER w AS p0
  FROM vals WINDOW w AS (PARTITION BY issn_l ORDER BY fetched_at))
SELECT issn_l, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY issn_l ORDER BY fetched_at) AS valid_to, title, publisher
FROM marked WHERE n = 1 OR title IS DISTINCT FROM t0 OR publisher IS DISTINCT FROM p0
