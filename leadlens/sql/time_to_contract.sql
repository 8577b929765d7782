WITH seen AS (
  SELECT * FROM (
    SELECT seq, ip_address, marketing_source, converted_to_contract,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast("timestamp" AS TIMESTAMP) END AS ts
    FROM (SELECT DISTINCT * FROM visit_log))
  WHERE ts < TIMESTAMP '2027-01-01' AND ip_address IS NOT NULL
),
entries AS (
  SELECT ip_address, marketing_source, ts AS entry FROM seen
  QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY ts, seq) = 1
),
signings AS (SELECT ip_address, min(ts) AS contract FROM seen WHERE converted_to_contract = 1 GROUP BY 1),
visitors AS (
  SELECT e.marketing_source, s.contract IS NOT NULL AS signs,
         (epoch_us(coalesce(s.contract, TIMESTAMP '2027-01-01')) - epoch_us(e.entry)) // 86400000000 AS day
  FROM entries e LEFT JOIN signings s USING (ip_address) WHERE e.marketing_source IS NOT NULL
),
days AS (SELECT marketing_source, day, count(*) AS signed FROM visitors WHERE signs GROUP BY 1, 2),
steps AS (
  SELECT d.marketing_source, d.day, d.signed, count(*) AS at_risk
  FROM days d JOIN visitors v ON v.marketing_source = d.marketing_source AND v.day >= d.day GROUP BY 1, 2, 3
)
SELECT s.marketing_source, s.day, s.at_risk, s.signed, 1 - product(1 - e.signed / e.at_risk) AS signed_share
FROM steps s JOIN steps e ON e.marketing_source = s.marketing_source AND e.day <= s.day
GROUP BY 1, 2, 3, 4
