WITH w AS (SELECT * FROM conformed ORDER BY seq DESC LIMIT 500)
SELECT count(*) AS leads, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(converted_to_contract), 0) AS BIGINT) AS contracts,
       coalesce(avg(satisfaction_rating), 0.0) AS avg_satisfaction,
       CASE WHEN coalesce(sum(converted_to_contract), 0) <> 0 THEN CAST(sum(revenue) AS DOUBLE) / sum(converted_to_contract) ELSE 0.0 END AS avg_deal_value,
       CASE WHEN count(*) <> 0 THEN CAST(coalesce(sum(converted_to_contract), 0) AS DOUBLE) / count(*) * 100 ELSE 0.0 END AS conversion_rate,
       CAST(coalesce(sum(webinar_registration), 0) AS BIGINT) AS webinar_signups,
       CAST(coalesce(sum(whitepaper_download), 0) AS BIGINT) AS whitepaper_downloads
FROM w
