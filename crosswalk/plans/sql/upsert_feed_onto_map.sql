-- Registry feed upserted onto the current map, without manual corrections.
SELECT k.issn,
       CASE WHEN f.issn IS NOT NULL THEN f.issn_l ELSE c.issn_l END AS issn_l
FROM (SELECT issn FROM issnl_current UNION SELECT issn FROM issnl_feed) k
LEFT JOIN issnl_current c ON c.issn = k.issn
LEFT JOIN issnl_feed f ON f.issn = k.issn
