-- Histogram of journal list lengths.
SELECT CAST(len(issns) AS INTEGER) AS n_issns, count(*) AS n_journals,
       count(*) FILTER (WHERE len(list_distinct(issns))
                        + CASE WHEN len(list_filter(issns, lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END
                        < len(issns)) AS with_repeats
FROM journal GROUP BY 1
