SELECT strftime(ts, '%Y-%m') AS month, CAST(sum(revenue) AS BIGINT) AS revenue FROM cur GROUP BY 1
