SELECT seq,
       CASE WHEN ts IS NULL THEN NULL
            WHEN date_trunc('second', ts) = ts THEN strftime(ts, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') END AS "timestamp",
       ip_address, country, request, status_code, marketing_source, industry_sector, satisfaction_rating,
       converted_to_contract, revenue, webinar_registration, whitepaper_download
FROM conformed
