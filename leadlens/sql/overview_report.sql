SELECT c.revenue, c.revenue_change_pct, CASE WHEN c.revenue_change_pct >= 0 THEN 'up' ELSE 'down' END AS revenue_direction,
       k.contracts, k.avg_deal_value, k.avg_satisfaction,
       coalesce((SELECT country FROM cur WHERE country IS NOT NULL GROUP BY country ORDER BY sum(revenue) DESC, country LIMIT 1), '--') AS top_country,
       k.leads
FROM changes c, kpi k
