SELECT o.slot, o.emp, o.dept,
       count(c.seq) AS leads,
       CAST(coalesce(sum(c.converted_to_contract), 0) AS BIGINT) AS contracts,
       CAST(coalesce(sum(c.revenue), 0) AS BIGINT) AS revenue,
       CASE WHEN count(c.seq) <> 0 THEN CAST(coalesce(sum(c.converted_to_contract), 0) AS DOUBLE) / count(c.seq) * 100 ELSE 0.0 END AS conversion_rate
FROM owners o
LEFT JOIN cur c ON o.owner_no = CAST(('0x' || substr(md5(CAST(c.seq AS VARCHAR)), 1, 8)) AS BIGINT) % o.k
GROUP BY o.slot, o.emp, o.dept
