-- The ISSN-L that most of the three maps give, manual corrections first.
WITH main AS (
SELECT k.issn,
       CASE WHEN m.issn IS NOT NULL THEN m.issn_l
            WHEN f.issn IS NOT NULL THEN f.issn_l
            ELSE c.issn_l END AS issn_l
FROM (SELECT issn FROM issnl_current UNION SELECT issn FROM issnl_feed
      UNION SELECT issn FROM issnl_manual) k
LEFT JOIN issnl_current c ON c.issn = k.issn
LEFT JOIN issnl_feed f ON f.issn = k.issn
LEFT JOIN issnl_manual m ON m.issn = k.issn),
s AS (
  SELECT issn, max(issn_l) AS issn_l FROM (SELECT unnest(json_transform(j.issns, '["VARCHAR"]')) AS issn, j.issn AS issn_l
    FROM source_journal j WHERE merge_into_id IS NULL) GROUP BY issn),
recs AS (
  SELECT unnest(json_transform(body, '{"results":[{"id":"VARCHAR","issn_l":"VARCHAR","issns":["VARCHAR"]}]}').results) AS r FROM catalog_pages),
c AS (SELECT issn, max(issn_l) AS issn_l FROM (SELECT unnest(r.issns) AS issn, r.issn_l AS issn_l FROM recs) GROUP BY issn),
v AS (
  SELECT issn, issn_l, 1 AS is_main FROM main UNION ALL SELECT issn, issn_l, 0 FROM s UNION ALL SELECT issn, issn_l, 0 FROM c),
t AS (SELECT issn, issn_l, count(*) AS n, max(is_main) AS is_main FROM v WHERE issn_l IS NOT NULL GROUP BY issn, issn_l),
e AS (SELECT *, row_number() OVER (PARTITION BY issn ORDER BY n DESC, is_main DESC, issn_l DESC) AS rn FROM t),
w AS (
  SELECT k.issn, CASE WHEN m.issn IS NOT NULL THEN m.issn_l ELSE e.issn_l END AS issn_l
  FROM (SELECT DISTINCT issn FROM v) k LEFT JOIN e ON e.issn IS NOT DISTINCT FROM k.issn AND rn = 1 LEFT JOIN issnl_manual m ON m.issn = k.issn)
SELECT w.issn, w.issn_l,
       CAST((SELECT count(v.issn_l) FROM v WHERE v.issn IS NOT DISTINCT FROM w.issn) AS INTEGER) AS n_votes,
       CAST((SELECT count(*) FROM v WHERE v.issn IS NOT DISTINCT FROM w.issn AND v.issn_l = w.issn_l) AS INTEGER) AS n_for
FROM w
