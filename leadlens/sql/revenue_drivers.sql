WITH periods AS (
  SELECT country, request, marketing_source, industry_sector, revenue, converted_to_contract, 1 AS now, 0 AS before FROM cur
  UNION ALL
  SELECT country, request, marketing_source, industry_sector, revenue, converted_to_contract, 0, 1 FROM prev
),
sets AS (
  SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(request) = 0 THEN 'request' END,
                   CASE WHEN grouping(marketing_source) = 0 THEN 'marketing_source' END,
                   CASE WHEN grouping(industry_sector) = 0 THEN 'industry_sector' END) AS dimensions,
         country, request, marketing_source, industry_sector,
         coalesce(sum(now), 0) AS leads, coalesce(sum(now * converted_to_contract), 0) AS contracts, coalesce(sum(now * revenue), 0) AS revenue,
         coalesce(sum(before), 0) AS old_leads, coalesce(sum(before * converted_to_contract), 0) AS old_contracts,
         coalesce(sum(before * revenue), 0) AS old_revenue
  FROM periods GROUP BY CUBE (country, request, marketing_source, industry_sector)
),
based AS (
  SELECT dimensions, country, request, marketing_source, industry_sector, leads, contracts, revenue,
         CASE WHEN none THEN leads ELSE old_leads END AS prev_leads,
         CASE WHEN none THEN contracts ELSE old_contracts END AS prev_contracts,
         CASE WHEN none THEN revenue ELSE old_revenue END AS prev_revenue
  FROM sets, (SELECT count(*) = 0 AS none FROM prev)
)
SELECT dimensions, country, request, marketing_source, industry_sector,
       CAST(leads AS BIGINT) AS leads, CAST(contracts AS BIGINT) AS contracts, CAST(revenue AS BIGINT) AS revenue,
       CAST(prev_leads AS BIGINT) AS prev_leads, CAST(prev_contracts AS BIGINT) AS prev_contracts, CAST(prev_revenue AS BIGINT) AS prev_revenue,
       CASE WHEN prev_leads > 0 THEN CAST((leads - prev_leads) * prev_revenue AS DOUBLE) / prev_leads ELSE CAST(revenue AS DOUBLE) END AS leads_effect,
       CASE WHEN prev_leads > 0 THEN CAST(revenue * prev_leads - leads * prev_revenue AS DOUBLE) / prev_leads ELSE 0.0 END AS value_effect
FROM based
