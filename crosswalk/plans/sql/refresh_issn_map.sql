-- Main map after the refresh: manual > feed > current, a present row wins even with NULL.
SELECT k.issn,
       CASE WHEN m.issn IS NOT NULL THEN m.issn_l
            WHEN f.issn IS NOT NULL THEN f.issn_l
            ELSE c.issn_l END AS issn_l
FROM (SELECT issn FROM issnl_current UNION SELECT issn FROM issnl_feed
      UNION SELECT issn FROM issnl_manual) k
LEFT JOIN issnl_current c ON c.issn = k.issn
LEFT JOIN issnl_feed f ON f.issn = k.issn
LEFT JOIN issnl_manual m ON m.issn = k.issn
