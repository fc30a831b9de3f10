-- Title and publisher of each journal's stored Crossref record.
WITH c AS (
  SELECT issn_l,
         trim(json_extract_string(api_raw_crossref, '$.message.title'), ' ') AS c_title,
         trim(json_extract_string(api_raw_crossref, '$.message.publisher'), ' ') AS c_publisher
  FROM journal)
SELECT issn_l, c_title AS title, c_publisher AS publisher FROM c
