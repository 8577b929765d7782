WITH labels AS (
  SELECT array_to_string(list_transform(string_split(lower(replace(replace(request, '/', ''), '.php', '')), ' '),
                                        lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS label,
         min(request) AS path
  FROM conformed GROUP BY 1
),
sets AS (
  SELECT country, l.label AS service, grouping(country) AS any_country, grouping(l.label) AS any_service,
         count(*) AS leads,
         CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue,
         CAST(coalesce(sum(converted_to_contract), 0) AS BIGINT) AS contracts,
         coalesce(avg(satisfaction_rating), 0.0) AS avg_satisfaction,
         CAST(coalesce(sum(webinar_registration), 0) AS BIGINT) AS webinar_signups,
         CAST(coalesce(sum(whitepaper_download), 0) AS BIGINT) AS whitepaper_downloads
  FROM cur LEFT JOIN labels l ON l.path = cur.request
  GROUP BY GROUPING SETS ((country, l.label), (country), (l.label), ())
)
SELECT country, service, s.leads, s.revenue,
       CASE WHEN base.revenue <> 0 THEN (CAST(s.revenue AS DOUBLE) - base.revenue) / base.revenue * 100 ELSE 0.0 END AS revenue_change_pct,
       s.contracts,
       CASE WHEN base.contracts <> 0 THEN (CAST(s.contracts AS DOUBLE) - base.contracts) / base.contracts * 100 ELSE 0.0 END AS contracts_change_pct,
       avg_satisfaction,
       CASE WHEN s.contracts <> 0 THEN CAST(s.revenue AS DOUBLE) / s.contracts ELSE 0.0 END AS avg_deal_value,
       CASE WHEN s.leads <> 0 THEN CAST(s.contracts AS DOUBLE) / s.leads * 100 ELSE 0.0 END AS conversion_rate,
       webinar_signups, whitepaper_downloads,
       CASE WHEN t.total_spend <> 0 THEN (CAST(s.revenue AS DOUBLE) - t.total_spend) / t.total_spend * 100 ELSE 0.0 END AS net_roi
FROM sets s, comparison c, spend_total t,
     LATERAL (SELECT CASE WHEN c.prev_rows = 0 THEN s.revenue ELSE c.prev_revenue END AS revenue,
                     CASE WHEN c.prev_rows = 0 THEN s.contracts ELSE c.prev_contracts END AS contracts) base
WHERE (any_country = 1 OR country IS NOT NULL) AND (any_service = 1 OR service IS NOT NULL)
