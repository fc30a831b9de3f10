-- Journals whose title changed across successive usable fetches.
WITH u AS (SELECT DISTINCT ON (fetch_id) * FROM journal_payloads WHERE http_status = 200 AND payload IS NOT NULL),
nodes AS (
  SELECT fetch_id, unnest(CAST(json_extract(payload, '$."@graph"') AS JSON[])) AS n, issn_l
  FROM u WHERE source <> 'crossref' AND json_type(payload, '$."@graph"') = 'ARRAY'),
own AS (
  SELECT fetch_id,
         CASE WHEN json_type(n, '$.mainTitle') = 'ARRAY' THEN json_extract_string(n, '$.mainTitle[0]')
              ELSE trim(CAST(json_extract(n, '$.mainTitle') AS VARCHAR), '"') END AS main_title,
         CASE WHEN json_type(n, '$.name') = 'ARRAY' THEN json_extract_string(n, '$.name[0]')
              ELSE trim(CAST(json_extract(n, '$.name') AS VARCHAR), '"') END AS name
  FROM nodes WHERE json_extract_string(n, '$."@id"') = 'resource/ISSN/' || issn_l),
reg AS (SELECT fetch_id, coalesce(min(main_title), min(name)) AS title FROM own GROUP BY fetch_id),
t AS (
  SELECT u.issn_l, u.source, u.fetched_at, u.fetch_id,
         CASE WHEN u.source = 'crossref' THEN trim(json_extract_string(u.payload, '$.message.title'), ' ')
              ELSE reg.title END AS title
  FROM u LEFT JOIN reg ON reg.fetch_id = u.fetch_id),
s AS (SELECT *, lag({'v': title}) OVER (PARTITION BY issn_l, source ORDER BY fetched_at, fetch_id) AS prev FROM t),
g AS (
  SELECT issn_l, source, count(*) AS n_fetches, count(DISTINCT title) AS n_titles,
         count(*) FILTER (WHERE prev IS NOT NULL AND prev.v IS DISTINCT FROM title) AS n_title_changes,
         arg_min({'v': title}, (fetched_at, fetch_id)).v AS first_title,
         arg_max({'v': title}, (fetched_at, fetch_id)).v AS last_title
  FROM s GROUP BY issn_l, source)
SELECT * FROM g WHERE n_title_changes > 0
