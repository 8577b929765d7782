SELECT country, CAST(sum(revenue) AS BIGINT) AS revenue FROM cur WHERE country IS NOT NULL GROUP BY country
