-- Clusters the main map splits over several linking ISSNs.
WITH RECURSIVE claims AS (
  SELECT unnest(json_transform(s.issns, '["VARCHAR"]')) AS issn, s.issn AS issn_l, s.journal_id
  FROM source_journal s WHERE s.merge_into_id IS NULL),
smap AS (SELECT issn, max(issn_l) AS issn_l FROM claims GROUP BY issn),
recs AS (
  SELECT unnest(json_transform(body, '{"results":[{"id":"VARCHAR","issn_l":"VARCHAR","issns":["VARCHAR"]}]}').results) AS r
  FROM catalog_pages),
cmap AS (SELECT issn, max(issn_l) AS issn_l FROM (SELECT unnest(r.issns) AS issn, r.issn_l AS issn_l FROM recs) GROUP BY issn),
pairs AS (SELECT issn AS u, issn_l AS v FROM issnl_current UNION ALL SELECT issn, issn_l FROM smap
          UNION ALL SELECT issn, issn_l FROM cmap
          UNION ALL SELECT unnest(issns), issn_l FROM journal),
e AS (SELECT u, v FROM pairs WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
      UNION SELECT v, u FROM pairs WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v),
nodes AS (SELECT u AS node FROM pairs WHERE u IS NOT NULL UNION SELECT v FROM pairs WHERE v IS NOT NULL
          UNION SELECT issn FROM issnl_current WHERE issn IS NOT NULL
          UNION SELECT issn FROM smap WHERE issn IS NOT NULL UNION SELECT issn FROM cmap WHERE issn IS NOT NULL
          UNION SELECT issn_l FROM journal WHERE issn_l IS NOT NULL),
reach(node, r) AS (SELECT node, node FROM nodes UNION SELECT reach.node, e.v FROM reach JOIN e ON e.u = reach.r),
lab AS (SELECT node, min(r) AS cluster_id FROM reach GROUP BY node),
clusters AS (SELECT node AS issn, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab),
vals AS (SELECT k.cluster_id, list(DISTINCT c.issn_l ORDER BY c.issn_l) AS issn_ls, max(k.cluster_size) AS n_issns
         FROM issnl_current c JOIN clusters k ON k.issn = c.issn WHERE c.issn_l IS NOT NULL GROUP BY k.cluster_id),
nj AS (SELECT k.cluster_id, count(*) AS n_journals FROM journal j JOIN clusters k ON k.issn = j.issn_l GROUP BY k.cluster_id)
SELECT v.cluster_id, v.issn_ls, v.n_issns, coalesce(nj.n_journals, 0) AS n_journals
FROM vals v LEFT JOIN nj ON nj.cluster_id = v.cluster_id WHERE len(v.issn_ls) >= 2
