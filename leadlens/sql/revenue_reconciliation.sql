WITH m AS (
  SELECT strftime(c.ts, '%Y-%m') AS month, c.request, count(*) AS rows,
         CAST(sum(c.converted_to_contract) AS BIGINT) AS contracts,
         CAST(sum(c.revenue) AS BIGINT) AS revenue,
         max(p.price) AS price,
         count_if(c.revenue <> coalesce(p.price, 0) * c.converted_to_contract) AS mismatched_rows
  FROM cur c LEFT JOIN service_prices p ON c.request = p.request
  GROUP BY 1, 2
)
SELECT month, request, rows, contracts, revenue, price,
       CAST(coalesce(price, 0) * contracts AS BIGINT) AS expected_revenue,
       revenue - CAST(coalesce(price, 0) * contracts AS BIGINT) AS difference,
       mismatched_rows
FROM m
