SELECT day, revenue,
       CAST(count(*) OVER w AS INTEGER) AS days_used,
       avg(revenue) OVER w AS avg_7
FROM daily
WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
