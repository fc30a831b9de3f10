-- Merge pointers of the second database followed to the surviving record.
WITH RECURSIVE s AS (SELECT journal_id, merge_into_id FROM source_journal),
w(start, cur, hops, path) AS (
  SELECT journal_id, merge_into_id, 1, [journal_id] FROM s WHERE merge_into_id IS NOT NULL
  UNION ALL
  SELECT w.start, s.merge_into_id, w.hops + 1, list_append(w.path, w.cur)
  FROM w JOIN s ON s.journal_id = w.cur
  WHERE s.merge_into_id IS NOT NULL AND NOT list_contains(w.path, w.cur)),
last AS (SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops, arg_max(path, hops) AS path FROM w GROUP BY start)
SELECT l.start AS journal_id,
       CASE WHEN list_contains(l.path, l.cur) THEN NULL WHEN t.journal_id IS NOT NULL THEN l.cur END AS final_id,
       CASE WHEN list_contains(l.path, l.cur) THEN NULL ELSE CAST(l.hops AS INTEGER) END AS hops,
       CASE WHEN list_contains(l.path, l.cur) THEN 'cycle' WHEN t.journal_id IS NOT NULL THEN 'resolved'
            ELSE 'dangling' END AS status
FROM last l LEFT JOIN s t ON t.journal_id = l.cur
