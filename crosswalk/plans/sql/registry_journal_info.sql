-- Title picked from each journal's own registry nodes.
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
i AS (
  SELECT issn_l, min(main_title) AS main_title, min(name) AS name,
         coalesce(min(main_title), min(name)) AS i_title
  FROM own GROUP BY issn_l)
SELECT issn_l, main_title, name, i_title AS title FROM i
