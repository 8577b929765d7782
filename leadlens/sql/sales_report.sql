SELECT c.revenue, c.revenue_change_pct, c.contracts, c.contracts_change_pct, k.conversion_rate, k.avg_deal_value, k.avg_satisfaction
FROM changes c, kpi k
