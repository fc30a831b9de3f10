-- Stored journal lists that differ from the main map's lists.
WITH mp AS (SELECT issn_l, list(issn ORDER BY issn) AS l FROM issnl_current
            WHERE issn_l IS NOT NULL GROUP BY issn_l)
SELECT j.issn_l,
       list_sort(list_distinct(list_filter(mp.l, lambda x: NOT list_contains(coalesce(j.issns, []), x)))) AS added,
       list_sort(list_distinct(list_filter(coalesce(j.issns, []), lambda x: x IS NULL OR NOT list_contains(mp.l, x)))) AS removed
FROM journal j JOIN mp ON mp.issn_l = j.issn_l
WHERE j.issns IS NULL OR list_sort(j.issns) IS DISTINCT FROM mp.l
