WITH m AS (
  SELECT batch_id, kind, CAST(received_at AS DATE) AS day, body,
         coalesce(CASE WHEN kind = 'snapshot' THEN shape = 'ARRAY' ELSE shape = 'OBJECT' END, false) AS valid,
         coalesce(kind = 'increment' AND shape = 'OBJECT' AND json_keys(body) = [], false) AS empty
  FROM feed_docs
), r AS (
  SELECT batch_id,
         row_number() OVER (PARTITION BY body ORDER BY batch_id) > 1 AS repeated
  FROM m WHERE kind = 'increment' AND valid AND NOT empty
)
SELECT m.day, m.kind, count(*) AS messages, count_if(NOT m.valid) AS invalid, count_if(m.empty) AS empty,
       count_if(coalesce(r.repeated, false)) AS repeated
FROM m LEFT JOIN r ON m.batch_id = r.batch_id
GROUP BY m.day, m.kind
