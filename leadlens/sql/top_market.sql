WITH by_country AS (
  SELECT country, CAST(sum(revenue) AS BIGINT) AS revenue FROM cur WHERE country IS NOT NULL GROUP BY country
), best AS (
  SELECT country, revenue FROM by_country ORDER BY revenue DESC, country LIMIT 1
)
SELECT coalesce((SELECT country FROM best), '--') AS top_country,
       coalesce((SELECT revenue FROM best), 0) AS revenue
