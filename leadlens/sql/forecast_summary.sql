WITH t AS (
  SELECT (SELECT f.forecast FROM forecast f WHERE f.i = 1) AS f1, b.last_revenue,
         ((((((0.0 + (SELECT forecast FROM forecast WHERE i = 1)) + (SELECT forecast FROM forecast WHERE i = 2))
           + (SELECT forecast FROM forecast WHERE i = 3)) + (SELECT forecast FROM forecast WHERE i = 4))
           + (SELECT forecast FROM forecast WHERE i = 5)) + (SELECT forecast FROM forecast WHERE i = 6))
           + (SELECT forecast FROM forecast WHERE i = 7) AS total
  FROM baseline b
), g AS (
  SELECT total, total / 7 AS daily_average,
         CASE WHEN last_revenue > 0 THEN (f1 - last_revenue) / last_revenue * 100 ELSE 0.0 END AS growth_pct
  FROM t
)
SELECT total, daily_average, growth_pct,
       CASE WHEN growth_pct > 5 THEN 'increase' WHEN growth_pct < -5 THEN 'decrease' ELSE 'stable' END AS outlook
FROM g
