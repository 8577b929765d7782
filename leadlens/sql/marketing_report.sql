SELECT c.revenue, c.revenue_change_pct, k.leads, k.webinar_signups, k.whitepaper_downloads, k.avg_satisfaction
FROM changes c, kpi k
