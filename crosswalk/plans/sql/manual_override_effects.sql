-- Effect of each manual correction on the registry feed.
SELECT m.issn, m.issn_l AS manual_issn_l, f.issn_l AS feed_issn_l,
       CASE WHEN f.issn IS NULL THEN 'adds_key'
            WHEN m.issn_l IS NOT DISTINCT FROM f.issn_l THEN 'no_op'
            WHEN m.issn_l IS NULL THEN 'unmaps' ELSE 'repoints' END AS effect
FROM issnl_manual m LEFT JOIN issnl_feed f ON f.issn = m.issn
