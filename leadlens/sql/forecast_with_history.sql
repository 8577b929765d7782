SELECT 'history' AS series, day, CAST(revenue AS DOUBLE) AS revenue FROM daily_gated WHERE rn <= 30
UNION ALL
SELECT 'forecast' AS series, day, forecast AS revenue FROM forecast
