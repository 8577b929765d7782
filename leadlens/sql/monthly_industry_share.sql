WITH m AS (
  SELECT strftime(ts, '%Y-%m') AS month, industry_sector, CAST(sum(revenue) AS BIGINT) AS revenue
  FROM cur WHERE industry_sector IS NOT NULL GROUP BY 1, 2
)
SELECT month, industry_sector, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
            THEN CAST(revenue AS DOUBLE) / sum(revenue) OVER (PARTITION BY month) * 100 ELSE 0.0 END AS share_pct
FROM m
