-- Fetcher activity per UTC day and source.
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM journal_payloads)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, source, count(*) AS n_fetches,
       count(*) FILTER (WHERE http_status = 200 AND payload IS NOT NULL) AS n_ok,
       count(DISTINCT issn_l) AS n_journals
FROM f GROUP BY ALL
