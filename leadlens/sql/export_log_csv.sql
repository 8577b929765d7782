SELECT c.seq,
       CASE WHEN c.ts IS NULL THEN NULL
            WHEN date_trunc('second', c.ts) = c.ts THEN strftime(c.ts, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(c.ts, '%Y-%m-%dT%H:%M:%S.%f') END AS "timestamp",
       c.ip_address, c.country, c.request, c.status_code, c.marketing_source, c.industry_sector, c.satisfaction_rating,
       c.converted_to_contract, c.revenue, c.webinar_registration, c.whitepaper_download, r.emp, r.dept
FROM conformed c JOIN routed r ON c.seq = r.seq
