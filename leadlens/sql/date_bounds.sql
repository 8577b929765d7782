SELECT min(CAST(ts AS DATE)) AS first_day, max(CAST(ts AS DATE)) AS last_day,
       CASE WHEN min(ts) IS NULL THEN NULL ELSE greatest(DATE '2024-01-01', min(CAST(ts AS DATE))) END AS default_start,
       max(CAST(ts AS DATE)) AS default_end
FROM conformed WHERE ts IS NOT NULL
