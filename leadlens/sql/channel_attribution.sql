WITH touches AS (
  SELECT * FROM (
    SELECT seq, ip_address, marketing_source, converted_to_contract, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast("timestamp" AS TIMESTAMP) END AS ts
    FROM (SELECT DISTINCT * FROM visit_log))
  WHERE ts IS NOT NULL AND ip_address IS NOT NULL AND marketing_source IS NOT NULL
),
pairs AS (
  SELECT c.seq, c.revenue, c.marketing_source AS own, t.marketing_source,
         row_number() OVER (PARTITION BY c.seq ORDER BY t.ts, t.seq) AS place,
         count(*) OVER (PARTITION BY c.seq) AS n
  FROM touches c JOIN touches t ON t.ip_address = c.ip_address AND t.ts BETWEEN c.ts - INTERVAL 30 DAY AND c.ts
  WHERE c.converted_to_contract = 1
),
credits AS (
  SELECT marketing_source, 0 AS first_touch, 0 AS last_touch, 0.0::DOUBLE AS linear FROM touches
  UNION ALL SELECT marketing_source, CASE WHEN place = 1 THEN revenue ELSE 0 END, 0, CAST(revenue AS DOUBLE) / n FROM pairs
  UNION ALL SELECT own, 0, revenue, 0 FROM pairs WHERE place = 1
)
SELECT c.marketing_source, CAST(sum(first_touch) AS BIGINT) AS first_touch, CAST(sum(last_touch) AS BIGINT) AS last_touch, sum(linear) AS linear,
       CASE WHEN any_value(spend) IS NULL THEN NULL WHEN any_value(spend) = 0 THEN 0.0
            ELSE (sum(linear) - any_value(spend)) / any_value(spend) * 100 END AS linear_roi
FROM credits c LEFT JOIN channel_spend USING (marketing_source)
GROUP BY c.marketing_source
