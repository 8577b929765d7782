WITH records AS (
  SELECT r.*, c.ts FROM (SELECT DISTINCT * FROM request_log) r JOIN conformed c USING (seq) WHERE c.ts IS NOT NULL
),
countries AS (
  SELECT lower(trim(nfc_normalize(country))) AS key, min(country) AS name FROM ip_prefixes GROUP BY 1
),
channels AS (
  SELECT replace(lower(trim(nfc_normalize(marketing_source))), '-', '_') AS key, min(marketing_source) AS name FROM channel_spend GROUP BY 1
),
fixed AS (
  SELECT r.*, coalesce(c.name, r.country, i.country) AS new_country, coalesce(m.name, r.marketing_source) AS new_source,
         CAST(coalesce(r.revenue, coalesce(p.price, 0) * r.converted_to_contract) AS BIGINT) AS new_revenue
  FROM records r
  LEFT JOIN countries c ON c.key = lower(trim(nfc_normalize(r.country)))
  LEFT JOIN channels m ON m.key = replace(lower(trim(nfc_normalize(r.marketing_source))), '-', '_')
  LEFT JOIN ip_prefixes i ON i.prefix = array_to_string(string_split(r.ip_address, '.')[1:2], '.')
  LEFT JOIN service_prices p ON p.request = r.request
)
SELECT seq, ts, ip_address, new_country AS country, request, status_code, new_source AS marketing_source, industry_sector,
       satisfaction_rating, converted_to_contract, new_revenue AS revenue, webinar_registration, whitepaper_download,
       new_country IS DISTINCT FROM country OR new_source IS DISTINCT FROM marketing_source OR revenue IS NULL AS repaired
FROM fixed
