-- Main-map chains: where an ISSN ends when its value is followed repeatedly.
WITH RECURSIVE m AS (SELECT issn, issn_l FROM issnl_current),
starts AS (SELECT a.issn FROM m a JOIN m b ON b.issn = a.issn_l
           WHERE a.issn_l IS NOT NULL AND a.issn_l <> a.issn AND b.issn_l IS DISTINCT FROM b.issn),
w(start, cur, steps, path) AS (
  SELECT m.issn, m.issn_l, 1, [m.issn] FROM m JOIN starts USING (issn)
  UNION ALL
  SELECT w.start, m.issn_l, w.steps + 1, list_append(w.path, w.cur)
  FROM w JOIN m ON m.issn = w.cur
  WHERE m.issn_l IS NOT NULL AND m.issn_l <> m.issn AND NOT list_contains(w.path, w.cur)),
last AS (SELECT start, arg_max(cur, steps) AS cur, max(steps) AS steps, arg_max(path, steps) AS path FROM w GROUP BY start)
SELECT l.start AS issn,
       CASE WHEN NOT list_contains(l.path, l.cur) AND k.issn IS NOT NULL AND k.issn_l = k.issn THEN l.cur END AS root,
       CAST(l.steps AS INTEGER) AS steps,
       CASE WHEN list_contains(l.path, l.cur) THEN 'cycle' WHEN k.issn IS NULL THEN 'open'
            WHEN k.issn_l IS NULL THEN 'null' ELSE 'root' END AS status
FROM last l LEFT JOIN m k ON k.issn = l.cur
