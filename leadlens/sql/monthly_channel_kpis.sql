SELECT strftime(ts, '%Y-%m') AS month, marketing_source, count(*) AS leads,
       CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(converted_to_contract) AS BIGINT) AS contracts,
       CAST(sum(converted_to_contract) AS DOUBLE) / count(*) * 100 AS conversion_rate
FROM cur WHERE marketing_source IS NOT NULL GROUP BY 1, 2
