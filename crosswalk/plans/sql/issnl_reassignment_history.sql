-- Changes of each ISSN's linking ISSN from one run that holds it to the next.
WITH s AS (SELECT DISTINCT run_at, issn, issn_l FROM issnl_snapshots),
p AS (
  SELECT issn, run_at, issn_l, lag(run_at) OVER w AS previous_run_at, lag(issn_l) OVER w AS old_issn_l
  FROM s WINDOW w AS (PARTITION BY issn ORDER BY run_at))
SELECT issn, run_at, previous_run_at, old_issn_l, issn_l AS new_issn_l,
       CAST(row_number() OVER (PARTITION BY issn ORDER BY run_at) AS INTEGER) AS change_no
FROM p WHERE previous_run_at IS NOT NULL AND old_issn_l IS DISTINCT FROM issn_l
