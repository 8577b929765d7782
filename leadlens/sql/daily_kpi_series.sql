SELECT CAST(ts AS DATE) AS day, count(*) AS leads, CAST(sum(revenue) AS BIGINT) AS revenue,
       CAST(sum(converted_to_contract) AS BIGINT) AS contracts,
       coalesce(avg(satisfaction_rating), 0.0) AS avg_satisfaction,
       CAST(sum(converted_to_contract) AS DOUBLE) / count(*) * 100 AS conversion_rate
FROM cur GROUP BY 1
