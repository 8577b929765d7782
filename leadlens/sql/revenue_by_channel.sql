SELECT marketing_source, CAST(sum(revenue) AS BIGINT) AS revenue, count(*) AS leads
FROM cur WHERE marketing_source IS NOT NULL GROUP BY marketing_source
