WITH origins AS (
  SELECT day, avg(revenue) OVER (ORDER BY day ROWS 6 PRECEDING) AS baseline,
         sum(rows) OVER (ORDER BY day) AS seen_rows, count(*) OVER (ORDER BY day) AS seen_days
  FROM daily
),
errors AS (
  SELECT CAST(date_diff('day', o.day, d.day) AS INTEGER) AS i, d.revenue,
         o.baseline * (1 + date_diff('day', o.day, d.day) * CAST(0.01 AS DOUBLE)) - d.revenue AS error
  FROM origins o JOIN daily d ON d.day > o.day AND d.day <= o.day + 7
  WHERE seen_rows >= 10 AND seen_days >= 5
)
SELECT i, count(*) AS forecasts, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
       CASE WHEN sum(revenue) <> 0 THEN sum(abs(error)) / sum(revenue) * 100 ELSE 0.0 END AS abs_error_pct
FROM errors GROUP BY i
