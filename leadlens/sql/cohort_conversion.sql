WITH visits AS (
  SELECT CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast("timestamp" AS TIMESTAMP) END AS ts,
         seq, ip_address, request, marketing_source, converted_to_contract, coalesce(revenue, 0) AS revenue
  FROM (SELECT DISTINCT * FROM visit_log)
),
counted AS (
  SELECT *, regexp_extract(ip_address, '^\d+\.\d+') AS network, strftime(ts, '%Y-%m') AS month
  FROM visits
  WHERE ts IS NOT NULL AND regexp_full_match(ip_address, '((25[0-5]|2[0-4]\d|[01]?\d?\d)\.){3}(25[0-5]|2[0-4]\d|[01]?\d?\d)')
),
firsts AS (SELECT network, min(month) AS first_month FROM counted GROUP BY network),
figures AS (
  SELECT first_month, count(DISTINCT network) AS networks, count(*) AS leads,
         CAST(coalesce(sum(converted_to_contract), 0) AS BIGINT) AS contracts, CAST(sum(revenue) AS BIGINT) AS revenue,
         count(*) FILTER (month > first_month) AS returning_leads,
         CAST(coalesce(sum(converted_to_contract) FILTER (month > first_month), 0) AS BIGINT) AS returning_contracts,
         CAST(coalesce(sum(revenue) FILTER (month > first_month), 0) AS BIGINT) AS returning_revenue
  FROM counted JOIN firsts USING (network) GROUP BY first_month
)
SELECT first_month, networks, leads, contracts, revenue, CAST(contracts AS DOUBLE) / leads * 100 AS conversion_rate,
       returning_leads, returning_contracts, returning_revenue,
       CASE WHEN returning_leads = 0 THEN 0.0 ELSE CAST(returning_contracts AS DOUBLE) / returning_leads * 100 END AS returning_conversion_rate
FROM figures
