SELECT f.request, f.requests, f.engaged, f.contracts,
       CAST(f.contracts AS DOUBLE) / f.requests * 100 AS conversion_rate,
       f.revenue, p.price, p.price * f.contracts AS expected_revenue
FROM (SELECT request, count(*) AS requests,
             count_if(webinar_registration = 1 OR whitepaper_download = 1) AS engaged,
             CAST(sum(converted_to_contract) AS BIGINT) AS contracts,
             CAST(sum(revenue) AS BIGINT) AS revenue
      FROM cur GROUP BY request) f
LEFT JOIN service_prices p ON f.request = p.request
