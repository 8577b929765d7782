WITH r AS (
  SELECT country, revenue,
         row_number() OVER (PARTITION BY country ORDER BY ts, seq) AS rn,
         count(*) OVER (PARTITION BY country) AS n
  FROM cur WHERE country IS NOT NULL
), h AS (
  SELECT country, sum(CASE WHEN rn <= n // 2 THEN revenue ELSE 0 END) AS a,
         sum(CASE WHEN rn > n // 2 THEN revenue ELSE 0 END) AS b
  FROM r WHERE n >= 4 GROUP BY country
)
SELECT country, round_even((CAST(b AS DOUBLE) - a) / a * 100 * 10, 0) / 10 AS growth_rate
FROM h WHERE a > 0 AND (SELECT count(*) FROM cur) >= 10
ORDER BY growth_rate DESC, country LIMIT 8
