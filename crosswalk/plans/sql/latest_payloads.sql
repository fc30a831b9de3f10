-- Newest usable fetch per journal and source.
WITH u AS (SELECT DISTINCT * FROM journal_payloads WHERE http_status = 200 AND payload IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY issn_l, source ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
             count(*) OVER (PARTITION BY issn_l, source) AS n_usable FROM u)
SELECT issn_l, source, fetch_id, fetched_at, payload, n_usable FROM r WHERE rn = 1
