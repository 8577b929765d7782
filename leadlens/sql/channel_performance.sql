SELECT s.marketing_source, s.spend, count(c.seq) AS leads,
       CAST(coalesce(sum(c.revenue), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(c.converted_to_contract), 0) AS BIGINT) AS contracts,
       CASE WHEN count(c.seq) > 0 THEN CAST(coalesce(sum(c.converted_to_contract), 0) AS DOUBLE) / count(c.seq) * 100 ELSE 0.0 END AS conversion_rate,
       CASE WHEN s.spend <> 0 THEN (CAST(coalesce(sum(c.revenue), 0) AS DOUBLE) - s.spend) / s.spend * 100 ELSE 0.0 END AS roi,
       CASE WHEN count(c.seq) > 0 THEN CAST(s.spend AS DOUBLE) / count(c.seq) ELSE 0.0 END AS cpl
FROM channel_spend s LEFT JOIN cur c ON c.marketing_source = s.marketing_source
GROUP BY s.marketing_source, s.spend
