WITH g AS (
  SELECT country, strftime(ts, '%Y-%m') AS month, count(*) AS leads,
         CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(converted_to_contract) AS BIGINT) AS contracts,
         coalesce(avg(satisfaction_rating), 0.0) AS avg_satisfaction,
         CAST(sum(converted_to_contract) AS DOUBLE) / count(*) * 100 AS conversion_rate
  FROM conformed WHERE ts IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2
)
SELECT g.*, coalesce(p.revenue, 0) AS prev_revenue,
       CASE WHEN coalesce(p.revenue, 0) <> 0 THEN (CAST(g.revenue AS DOUBLE) - p.revenue) / p.revenue * 100 ELSE 0.0 END AS revenue_change_pct
FROM g LEFT JOIN g p
  ON p.country = g.country
 AND p.month = strftime(CAST(g.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
