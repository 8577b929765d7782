WITH located AS (
  SELECT c.seq, c.ip_address, c.country,
         CASE WHEN c.ip_address IS NULL THEN NULL
              WHEN strpos(c.ip_address, '.') = 0 THEN c.ip_address
              ELSE array_to_string(string_split(c.ip_address, '.')[1:2], '.') END AS prefix
  FROM conformed c
)
SELECT l.seq, l.ip_address, l.prefix, i.country AS located_country,
       CASE WHEN i.country IS NULL OR l.country IS NULL THEN NULL ELSE i.country = l.country END AS agrees
FROM located l LEFT JOIN ip_prefixes i ON l.prefix = i.prefix
