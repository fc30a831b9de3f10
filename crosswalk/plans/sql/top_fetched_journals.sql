-- The most fetched journals, ties at the cut kept.
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM journal_payloads),
g AS (SELECT issn_l, count(*) AS n_fetches FROM f GROUP BY issn_l),
r AS (SELECT issn_l, n_fetches, n_fetches / (SELECT count(*) FROM f) AS share,
             CAST(rank() OVER (ORDER BY n_fetches DESC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10
