-- The newest map without what the newest run but one changed and nothing changed since.
WITH runs AS (SELECT run_at, row_number() OVER (ORDER BY run_at DESC) AS n FROM (SELECT DISTINCT run_at FROM issnl_snapshots)),
s AS (SELECT DISTINCT n, issn, issn_l FROM issnl_snapshots JOIN runs USING (run_at) WHERE n <= 3),
k AS (
  SELECT i.issn, a.issn IS NOT NULL AS had, a.issn_l AS before, b.issn IS NOT NULL AS got, b.issn_l AS after, c.issn IS NOT NULL AS has, c.issn_l AS now
  FROM (SELECT DISTINCT issn FROM s) i LEFT JOIN s a ON a.issn = i.issn AND a.n = 3
  LEFT JOIN s b ON b.issn = i.issn AND b.n = 2 LEFT JOIN s c ON c.issn = i.issn AND c.n = 1),
r AS (
  SELECT *, (had <> got OR before IS DISTINCT FROM after) AND has = got AND now IS NOT DISTINCT FROM after AS reverted FROM k)
SELECT issn, CASE WHEN reverted THEN before ELSE now END AS issn_l, reverted FROM r WHERE CASE WHEN reverted THEN had ELSE has END
