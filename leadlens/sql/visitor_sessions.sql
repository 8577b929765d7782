WITH visits AS (
  SELECT CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast("timestamp" AS TIMESTAMP) END AS ts,
         seq, ip_address, request, marketing_source, converted_to_contract, coalesce(revenue, 0) AS revenue
  FROM (SELECT DISTINCT * FROM visit_log)
),
marked AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM visits WHERE ts IS NOT NULL AND ip_address IS NOT NULL
  WINDOW w AS (PARTITION BY ip_address ORDER BY ts, seq)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip_address ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session FROM marked
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY ip_address, session ORDER BY ts, seq) AS rn,
         row_number() OVER (PARTITION BY ip_address, session ORDER BY ts DESC, seq DESC) AS back
  FROM numbered
)
SELECT ip_address, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
       max(request) FILTER (rn = 1) AS landing_page, max(request) FILTER (back = 1) AS exit_page,
       max(marketing_source) FILTER (rn = 1) AS marketing_source,
       CAST(coalesce(sum(converted_to_contract), 0) AS BIGINT) AS contracts, CAST(sum(revenue) AS BIGINT) AS revenue
FROM placed GROUP BY ip_address, session
