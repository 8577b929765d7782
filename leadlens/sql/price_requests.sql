SELECT c.seq, c.request, c.converted_to_contract, p.price,
       CAST(coalesce(p.price, 0) * c.converted_to_contract AS BIGINT) AS attributed_revenue,
       coalesce(coalesce(p.price, 0) * c.converted_to_contract = c.revenue, false) AS matches
FROM conformed c LEFT JOIN service_prices p ON c.request = p.request
