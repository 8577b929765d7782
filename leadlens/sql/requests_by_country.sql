SELECT country, count(*) AS requests FROM cur WHERE country IS NOT NULL
GROUP BY country ORDER BY requests DESC, country LIMIT 8
