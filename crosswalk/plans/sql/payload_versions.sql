-- Distinct payload texts and changes between consecutive usable fetches.
WITH u AS (SELECT DISTINCT ON (fetch_id) * FROM journal_payloads WHERE http_status = 200 AND payload IS NOT NULL),
s AS (SELECT *, lag(payload) OVER (PARTITION BY issn_l, source ORDER BY fetched_at, fetch_id) AS prev FROM u)
SELECT issn_l, source, count(DISTINCT payload) AS n_versions,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> payload) AS n_changes,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM s GROUP BY issn_l, source
