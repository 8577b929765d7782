WITH d AS (
  SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM conformed WHERE ts IS NOT NULL
), l AS (
  SELECT CASE WHEN newest > ts THEN CAST(floor(date_diff('microsecond', ts, newest) / 86400000000) AS BIGINT) ELSE 0 END AS lag_days
  FROM d
)
SELECT lag_days, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM l GROUP BY lag_days
