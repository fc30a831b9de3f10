-- Manual corrections laid over the registry feed.
SELECT k.issn,
       CASE WHEN m.issn IS NOT NULL THEN m.issn_l ELSE f.issn_l END AS issn_l
FROM (SELECT issn FROM issnl_feed UNION SELECT issn FROM issnl_manual) k
LEFT JOIN issnl_feed f ON f.issn = k.issn
LEFT JOIN issnl_manual m ON m.issn = k.issn
