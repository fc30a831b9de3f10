-- Fetch ids delivered more than once.
SELECT fetch_id, count(*) AS n_copies,
       count(DISTINCT (issn_l, source, fetched_at, landed_at, http_status, payload)) = 1 AS all_equal
FROM journal_payloads GROUP BY fetch_id HAVING count(*) >= 2
