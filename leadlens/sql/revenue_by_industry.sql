WITH s AS (
  SELECT industry_sector, CAST(sum(revenue) AS BIGINT) AS revenue FROM cur
  WHERE industry_sector IS NOT NULL GROUP BY industry_sector
)
SELECT industry_sector, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / sum(revenue) OVER () * 100 ELSE 0.0 END AS share_pct
FROM s
