-- ISSNs whose main-map value the refresh adds or changes.
WITH n AS (
  SELECT k.issn, c.issn IS NOT NULL AS in_current, c.issn_l AS old_issn_l,
         CASE WHEN m.issn IS NOT NULL THEN m.issn_l WHEN f.issn IS NOT NULL THEN f.issn_l
              ELSE c.issn_l END AS new_issn_l,
         m.issn IS NOT NULL AS by_manual
  FROM (SELECT issn FROM issnl_current UNION SELECT issn FROM issnl_feed
        UNION SELECT issn FROM issnl_manual) k
  LEFT JOIN issnl_current c ON c.issn = k.issn
  LEFT JOIN issnl_feed f ON f.issn = k.issn
  LEFT JOIN issnl_manual m ON m.issn = k.issn)
SELECT issn,
       CASE WHEN NOT in_current THEN 'added' WHEN new_issn_l IS NULL THEN 'nulled'
            WHEN old_issn_l IS NULL THEN 'filled' ELSE 'changed' END AS change,
       old_issn_l, new_issn_l, by_manual
FROM n
WHERE NOT in_current OR old_issn_l IS DISTINCT FROM new_issn_l
