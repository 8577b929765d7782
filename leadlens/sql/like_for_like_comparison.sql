SELECT revenue, contracts, prev_rows, prev_revenue, prev_contracts, revenue_change_pct, contracts_change_pct,
       CASE WHEN revenue_change_pct >= 0 THEN 'up' ELSE 'down' END AS revenue_direction,
       CASE WHEN contracts_change_pct >= 0 THEN 'up' ELSE 'down' END AS contracts_direction
FROM changes
