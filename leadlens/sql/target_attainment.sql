WITH ch AS (
  SELECT p.marketing_source, (CAST(coalesce(sum(c.revenue), 0) AS DOUBLE) - p.spend) / p.spend * 100 AS roi
  FROM paid p LEFT JOIN cur c ON c.marketing_source = p.marketing_source GROUP BY p.marketing_source, p.spend
), m AS (
  SELECT strftime(ts, '%Y-%m') AS month, marketing_source, CAST(sum(revenue) AS BIGINT) AS revenue, count(*) AS leads
  FROM cur WHERE marketing_source IN (SELECT marketing_source FROM paid) GROUP BY 1, 2
), sat AS (
  SELECT CAST(ts AS DATE) AS day, avg(satisfaction_rating) AS a FROM cur GROUP BY 1
)
SELECT 'channel_roi' AS metric, marketing_source AS subject, roi AS value, 0.0 AS threshold, roi >= 0 AS met FROM ch
UNION ALL
SELECT 'monthly_roi', month || ' ' || marketing_source, v, 0.0, v >= 0
FROM (SELECT month, marketing_source,
             CAST(printf('%.1f', (CAST(revenue AS DOUBLE) - leads * 50) / (leads * 50) * 100) AS DOUBLE) AS v
      FROM m WHERE (SELECT count(*) FROM cur) >= 10)
UNION ALL
SELECT 'daily_satisfaction', strftime(day, '%Y-%m-%d'), a, 3.5, a >= 3.5 FROM sat WHERE a IS NOT NULL
UNION ALL
SELECT 'avg_deal_value', 'all', avg_deal_value, 3500.0, avg_deal_value >= 3500 FROM kpi
UNION ALL
SELECT 'avg_satisfaction', 'all', avg_satisfaction, 4.0, avg_satisfaction >= 4.0 FROM kpi
UNION ALL
SELECT 'net_roi', 'all', net_roi, 50.0, net_roi > 50 FROM roi
