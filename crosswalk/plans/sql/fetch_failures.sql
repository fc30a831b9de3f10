-- Journals and sources with failed fetches.
WITH f AS (SELECT DISTINCT ON (fetch_id) fetch_id, issn_l, source, fetched_at, http_status,
                  NOT (http_status = 200 AND payload IS NOT NULL) AS failed
           FROM journal_payloads),
r AS (SELECT *, row_number() OVER (PARTITION BY issn_l, source ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM f),
g AS (SELECT issn_l, source, count(*) AS n_fetches, count(*) FILTER (WHERE failed) AS n_failures FROM f GROUP BY ALL)
SELECT g.issn_l, g.source, g.n_fetches, g.n_failures, r.http_status AS last_status, r.failed AS last_failed
FROM g JOIN r ON r.issn_l = g.issn_l AND r.source = g.source AND r.rn = 1
WHERE g.n_failures > 0
