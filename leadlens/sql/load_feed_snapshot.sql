SELECT batch_id, pos, ts, ip_address, country, request, status_code, marketing_source, industry_sector,
       satisfaction_rating, converted_to_contract, revenue, webinar_registration, whitepaper_download, emp, dept
FROM feed_owned WHERE kind_of = 'snapshot'
