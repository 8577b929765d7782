SELECT c.revenue, c.revenue_change_pct, r.total_spend, r.net_roi, k.avg_satisfaction, k.conversion_rate
FROM changes c, roi r, kpi k
