SELECT total_spend, revenue, net_roi FROM roi
