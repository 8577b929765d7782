WITH d AS (
  SELECT country, CAST(ts AS DATE) AS day, CAST(sum(revenue) AS BIGINT) AS revenue, count(*) AS rows
  FROM cur WHERE country IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT *, sum(rows) OVER (PARTITION BY country) AS crows, count(*) OVER (PARTITION BY country) AS cdays,
         row_number() OVER (PARTITION BY country ORDER BY day DESC) AS rn
  FROM d
), b AS (
  SELECT country, avg(revenue) AS baseline, max(day) AS last_day FROM g
  WHERE crows >= 10 AND cdays >= 5 AND rn <= 7 GROUP BY country
)
SELECT country, CAST(i AS INTEGER) AS i, CAST(last_day + CAST(i AS INTEGER) AS DATE) AS day, baseline * (1 + i * 1e-2) AS forecast
FROM b, range(1, 8) r(i)
