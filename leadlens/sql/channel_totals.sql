SELECT p.marketing_source, p.spend, CAST(coalesce(sum(c.revenue), 0) AS BIGINT) AS revenue, count(c.seq) AS leads
FROM paid p LEFT JOIN cur c ON c.marketing_source = p.marketing_source
GROUP BY p.marketing_source, p.spend
