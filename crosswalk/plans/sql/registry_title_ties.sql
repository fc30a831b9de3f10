-- Journals whose own registry nodes disagree on mainTitle.
WITH nodes AS (
  SELECT issn_l, unnest(CAST(json_extract(api_raw_issn, '$."@graph"') AS JSON[])) AS n
  FROM journal WHERE json_type(api_raw_issn, '$."@graph"') = 'ARRAY'),
own AS (
  SELECT issn_l,
         CASE WHEN json_type(n, '$.mainTitle') = 'ARRAY' THEN json_extract_string(n, '$.mainTitle[0]')
              ELSE trim(CAST(json_extract(n, '$.mainTitle') AS VARCHAR), '"') END AS main_title,
         CASE WHEN json_type(n, '$.name') = 'ARRAY' THEN json_extract_string(n, '$.name[0]')
              ELSE trim(CAST(json_extract(n, '$.name') AS VARCHAR), '"') END AS name
  FROM nodes WHERE json_extract_string(n, '$."@id"') = 'resource/ISSN/' || issn_l),
t AS (SELECT issn_l, count(*) AS n_own,
  list(DISTINCT main_title ORDER BY main_title) FILTER (WHERE main_title IS NOT NULL) AS candidates
  FROM own GROUP BY issn_l)
SELECT issn_l, candidates, candidates[1] AS chosen FROM t
WHERE n_own >= 2 AND len(candidates) >= 2
