conformed AS (
  SELECT seq,
         CASE WHEN regexp_full_match("timestamp", '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
              THEN try_cast("timestamp" AS TIMESTAMP) END AS ts,
         ip_address, country, request, status_code, marketing_source, industry_sector,
         satisfaction_rating, converted_to_contract, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue,
         webinar_registration, whitepaper_download
  FROM (SELECT DISTINCT * FROM request_log)
),
cur AS (
  SELECT * FROM conformed WHERE ts >= TIMESTAMP '{cur_lo}' AND ts < TIMESTAMP '{cur_hi}'
),
prev AS (
  SELECT * FROM conformed WHERE ts >= TIMESTAMP '{prev_lo}' AND ts < TIMESTAMP '{prev_hi}'
),
paid AS (
  SELECT marketing_source, spend FROM channel_spend WHERE spend <> 0
),
kpi AS (
  SELECT count(*) AS leads,
         CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue,
         CAST(coalesce(sum(converted_to_contract), 0) AS BIGINT) AS contracts,
         coalesce(avg(satisfaction_rating), 0.0) AS avg_satisfaction,
         CASE WHEN coalesce(sum(converted_to_contract), 0) <> 0
              THEN CAST(sum(revenue) AS DOUBLE) / CAST(sum(converted_to_contract) AS DOUBLE) ELSE 0.0 END AS avg_deal_value,
         CASE WHEN count(*) <> 0
              THEN CAST(coalesce(sum(converted_to_contract), 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 ELSE 0.0 END AS conversion_rate,
         CAST(coalesce(sum(webinar_registration), 0) AS BIGINT) AS webinar_signups,
         CAST(coalesce(sum(whitepaper_download), 0) AS BIGINT) AS whitepaper_downloads
  FROM cur
),
comparison AS (
  SELECT k.revenue, k.contracts, p.prev_rows,
         CASE WHEN p.prev_rows = 0 THEN k.revenue ELSE p.prev_revenue END AS prev_revenue,
         CASE WHEN p.prev_rows = 0 THEN k.contracts ELSE p.prev_contracts END AS prev_contracts
  FROM kpi k, (SELECT count(*) AS prev_rows,
                      CAST(coalesce(sum(revenue), 0) AS BIGINT) AS prev_revenue,
                      CAST(coalesce(sum(converted_to_contract), 0) AS BIGINT) AS prev_contracts
               FROM prev) p
),
changes AS (
  SELECT *,
         CASE WHEN prev_revenue <> 0 THEN (CAST(revenue AS DOUBLE) - prev_revenue) / prev_revenue * 100 ELSE 0.0 END AS revenue_change_pct,
         CASE WHEN prev_contracts <> 0 THEN (CAST(contracts AS DOUBLE) - prev_contracts) / prev_contracts * 100 ELSE 0.0 END AS contracts_change_pct
  FROM comparison
),
spend_total AS (
  SELECT CAST(coalesce(sum(spend), 0) AS BIGINT) AS total_spend FROM channel_spend
),
roi AS (
  SELECT s.total_spend, k.revenue,
         CASE WHEN s.total_spend <> 0 THEN (CAST(k.revenue AS DOUBLE) - s.total_spend) / s.total_spend * 100 ELSE 0.0 END AS net_roi
  FROM spend_total s, kpi k
),
daily AS (
  SELECT CAST(ts AS DATE) AS day, CAST(sum(revenue) AS BIGINT) AS revenue, count(*) AS rows
  FROM cur GROUP BY 1
),
daily_gated AS (
  SELECT *, row_number() OVER (ORDER BY day DESC) AS rn
  FROM daily
  WHERE (SELECT count(*) FROM cur) >= 10 AND (SELECT count(*) FROM daily) >= 5
),
baseline AS (
  SELECT avg(revenue) AS baseline, CAST(count(*) AS INTEGER) AS days_used, max(day) AS last_day,
         arg_max(revenue, day) AS last_revenue
  FROM daily_gated WHERE rn <= 7
  HAVING count(*) > 0
),
forecast AS (
  SELECT CAST(i AS INTEGER) AS i, CAST(last_day + CAST(i AS INTEGER) AS DATE) AS day,
         strftime(CAST(last_day + CAST(i AS INTEGER) AS DATE), '%b %d') AS label,
         baseline * (1 + i * 1e-2) AS forecast
  FROM baseline, range(1, 8) r(i)
)
,
owners AS (
  SELECT slot, emp, dept, row_number() OVER (ORDER BY slot) - 1 AS owner_no, count(*) OVER () AS k FROM lead_owners
),
routed AS (
  SELECT c.seq, o.slot, o.emp, o.dept
  FROM conformed c
  JOIN owners o ON o.owner_no = CAST(('0x' || substr(md5(CAST(c.seq AS VARCHAR)), 1, 8)) AS BIGINT) % o.k
),
feed_docs AS (
  SELECT batch_id, received_at, kind, body,
         CASE WHEN json_valid(body) THEN json_type(body) END AS shape
  FROM feed_batches
),
feed_elements AS (
  SELECT d.batch_id, CAST(e.pos - 1 AS INTEGER) AS pos, e.value AS rec
  FROM feed_docs d, LATERAL (SELECT unnest(range(1, CAST(json_array_length(d.body) AS BIGINT) + 1)) AS pos,
                                    unnest(CAST(json_extract(d.body, '$[*]') AS JSON[])) AS value) e
  WHERE d.kind = 'snapshot' AND d.shape = 'ARRAY'
),
feed_objects AS (
  SELECT batch_id, 0 AS pos, CAST(body AS JSON) AS rec
  FROM feed_docs WHERE kind = 'increment' AND shape = 'OBJECT' AND json_keys(body) <> []
)
,
feed_typed AS (
  SELECT batch_id, pos, kind_of,
         CASE WHEN regexp_full_match(t_timestamp, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
              THEN try_cast(t_timestamp AS TIMESTAMP) END AS ts,
         ip_address, country, request, status_code, marketing_source, industry_sector, satisfaction_rating,
         converted_to_contract, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue, webinar_registration, whitepaper_download
  FROM (
    SELECT batch_id, pos, kind_of,
           CASE WHEN json_type(rec, '$.timestamp') = 'VARCHAR' THEN json_extract_string(rec, '$.timestamp') END AS t_timestamp,
           CASE WHEN json_type(rec, '$.ip_address') = 'VARCHAR' THEN json_extract_string(rec, '$.ip_address') END AS ip_address,
           CASE WHEN json_type(rec, '$.country') = 'VARCHAR' THEN json_extract_string(rec, '$.country') END AS country,
           CASE WHEN json_type(rec, '$.request') = 'VARCHAR' THEN json_extract_string(rec, '$.request') END AS request,
           try_cast(json_extract_string(rec, '$.status_code') AS INTEGER) AS status_code,
           CASE WHEN json_type(rec, '$.marketing_source') = 'VARCHAR' THEN json_extract_string(rec, '$.marketing_source') END AS marketing_source,
           CASE WHEN json_type(rec, '$.industry_sector') = 'VARCHAR' THEN json_extract_string(rec, '$.industry_sector') END AS industry_sector,
           try_cast(json_extract_string(rec, '$.satisfaction_rating') AS INTEGER) AS satisfaction_rating,
           try_cast(json_extract_string(rec, '$.converted_to_contract') AS INTEGER) AS converted_to_contract,
           try_cast(json_extract_string(rec, '$.revenue') AS BIGINT) AS revenue,
           try_cast(json_extract_string(rec, '$.webinar_registration') AS INTEGER) AS webinar_registration,
           try_cast(json_extract_string(rec, '$.whitepaper_download') AS INTEGER) AS whitepaper_download
    FROM (SELECT batch_id, pos, 'snapshot' AS kind_of, rec FROM feed_elements
          UNION ALL SELECT batch_id, pos, 'increment', rec FROM feed_objects)
  )
),
feed_owned AS (
  SELECT f.*, o.emp, o.dept
  FROM feed_typed f
  JOIN owners o ON o.owner_no = CAST(('0x' || substr(md5(CAST(f.batch_id AS VARCHAR) || ':' || CAST(f.pos AS VARCHAR)), 1, 8)) AS BIGINT) % o.k
),
feed_boot AS (
  SELECT min(batch_id) AS boot_id FROM feed_batches WHERE kind = 'snapshot'
),
ingested AS (
  SELECT batch_id, pos, ts, ip_address, country, request, status_code, marketing_source, industry_sector,
         satisfaction_rating, converted_to_contract, revenue, webinar_registration, whitepaper_download, emp, dept
  FROM feed_owned, feed_boot
  WHERE (kind_of = 'snapshot' AND batch_id = boot_id) OR (kind_of = 'increment' AND batch_id > boot_id)
)
