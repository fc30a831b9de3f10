-- Fetches that landed more than a day after they were fetched.
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM journal_payloads)
SELECT l.fetch_id, l.issn_l, l.source, l.fetched_at, l.landed_at,
       CAST(floor((epoch_us(l.landed_at) - epoch_us(l.fetched_at)) / 1000000) AS BIGINT) AS delay_seconds,
       EXISTS (SELECT 1 FROM f o WHERE o.issn_l = l.issn_l AND o.source = l.source
                 AND o.http_status = 200 AND o.payload IS NOT NULL
                 AND o.fetched_at > l.fetched_at AND o.landed_at < l.landed_at) AS superseded
FROM f l
WHERE epoch_us(l.landed_at) - epoch_us(l.fetched_at) > 86400000000
