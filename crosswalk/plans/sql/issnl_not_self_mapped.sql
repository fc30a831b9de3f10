-- Linking ISSNs used as values that do not map to themselves.
WITH used AS (SELECT issn_l, count(*) AS n_members FROM issnl_current
              WHERE issn_l IS NOT NULL GROUP BY issn_l)
SELECT u.issn_l, c.issn IS NOT NULL AS is_key, c.issn_l AS own_value, u.n_members
FROM used u LEFT JOIN issnl_current c ON c.issn = u.issn_l
WHERE c.issn IS NULL OR c.issn_l IS DISTINCT FROM u.issn_l
