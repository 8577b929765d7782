WITH s AS (
  SELECT CASE WHEN b.last_revenue > 0 THEN (f.forecast - b.last_revenue) / b.last_revenue * 100 ELSE 0.0 END AS growth_pct
  FROM baseline b, forecast f WHERE f.i = 1
)
SELECT 'low_conversion' AS rule, 'warning' AS severity, conversion_rate AS value, 8.0 AS threshold FROM kpi WHERE conversion_rate < 8
UNION ALL
SELECT 'revenue_drop', 'error', CAST(revenue AS DOUBLE), prev_revenue * 0.9e0 FROM changes WHERE revenue < prev_revenue * 0.9e0
UNION ALL
SELECT 'forecast_outlook', CASE WHEN growth_pct > 5 THEN 'success' WHEN growth_pct < -5 THEN 'warning' ELSE 'info' END,
       growth_pct, 5.0 FROM s
