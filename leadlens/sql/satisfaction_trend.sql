SELECT CAST(ts AS DATE) AS day, avg(satisfaction_rating) AS avg_satisfaction FROM cur GROUP BY 1
