-- Journals left without a title by the metadata run.
WITH c AS (
  SELECT issn_l,
         trim(json_extract_string(api_raw_crossref, '$.message.title'), ' ') AS c_title,
         trim(json_extract_string(api_raw_crossref, '$.message.publisher'), ' ') AS c_publisher
  FROM journal),
nodes AS (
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
  FROM own GROUP BY issn_l),
r AS (
  SELECT j.issn_l, j.issns, j.title AS old_title, j.publisher AS old_publisher,
         j.api_raw_crossref, j.api_raw_issn, c.c_title, c.c_publisher, i.i_title,
         i.issn_l IS NOT NULL AS has_own_node,
         m.title AS m_title, m.publisher AS m_publisher,
         coalesce(m.title, regexp_replace(trim(coalesce(c.c_title, i.i_title), '"'), '[\x00-\x1F\x7F-\x9F]', '', 'g')) AS title,
         coalesce(m.publisher, regexp_replace(trim(c.c_publisher, '"'), '[\x00-\x1F\x7F-\x9F]', '', 'g')) AS publisher
  FROM journal j LEFT JOIN c ON c.issn_l = j.issn_l LEFT JOIN i ON i.issn_l = j.issn_l
  LEFT JOIN journal_manual m ON m.issn_l = j.issn_l),
rp AS (
  SELECT *, coalesce(contains(lower(publisher), 'crossref test'), false) AS purged FROM r)
SELECT issn_l, api_raw_crossref IS NOT NULL AS has_crossref, api_raw_issn IS NOT NULL AS has_registry,
       has_own_node, CAST(len(issns) AS INTEGER) AS n_issns
FROM rp WHERE NOT purged AND title IS NULL
