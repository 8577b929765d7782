WITH c AS (
  SELECT country, count(*) AS leads, CAST(sum(revenue) AS BIGINT) AS revenue,
         CAST(sum(converted_to_contract) AS BIGINT) AS contracts,
         CAST(sum(converted_to_contract) AS DOUBLE) / count(*) * 100 AS conversion_rate,
         coalesce(avg(satisfaction_rating), 0.0) AS avg_satisfaction
  FROM cur WHERE country IS NOT NULL GROUP BY country
), r AS (
  SELECT country, revenue,
         row_number() OVER (PARTITION BY country ORDER BY ts, seq) AS rn,
         count(*) OVER (PARTITION BY country) AS n
  FROM cur WHERE country IS NOT NULL
), h AS (
  SELECT country, sum(CASE WHEN rn <= n // 2 THEN revenue ELSE 0 END) AS a,
         sum(CASE WHEN rn > n // 2 THEN revenue ELSE 0 END) AS b
  FROM r WHERE n >= 4 GROUP BY country
), g AS (
  SELECT country, round_even((CAST(b AS DOUBLE) - a) / a * 100 * 10, 0) / 10 AS growth_rate
  FROM h WHERE a > 0 AND (SELECT count(*) FROM cur) >= 10
)
SELECT c.country, c.leads, c.revenue,
       CASE WHEN sum(c.revenue) OVER () <> 0 THEN CAST(c.revenue AS DOUBLE) / sum(c.revenue) OVER () * 100 ELSE 0.0 END AS revenue_share_pct,
       c.contracts, c.conversion_rate, c.avg_satisfaction, g.growth_rate
FROM c LEFT JOIN g ON c.country = g.country
