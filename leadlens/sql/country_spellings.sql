WITH s AS (
  SELECT country, count(*) AS rows FROM conformed WHERE country IS NOT NULL GROUP BY country
), k AS (
  SELECT lower(trim(nfc_normalize(country))) AS key, country, rows FROM s
)
SELECT key,
       first(country ORDER BY rows DESC, country) OVER (PARTITION BY key) AS canonical,
       country AS spelling, rows,
       sum(rows) OVER (PARTITION BY key) AS key_rows,
       count(*) OVER (PARTITION BY key) AS spellings
FROM k
