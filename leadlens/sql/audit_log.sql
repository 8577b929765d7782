WITH rec AS (SELECT DISTINCT * FROM request_log),
parsed AS (
  SELECT r.*,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast("timestamp" AS TIMESTAMP) END AS pts,
         p.price AS lp,
         CASE WHEN r.ip_address IS NULL THEN NULL
              WHEN strpos(r.ip_address, '.') = 0 THEN r.ip_address
              ELSE array_to_string(string_split(r.ip_address, '.')[1:2], '.') END AS pfx
  FROM rec r LEFT JOIN service_prices p ON r.request = p.request
),
counts AS (
  SELECT
    (SELECT count(*) FROM request_log) - count(*) AS repeated_delivery,
    count_if(pts IS NULL) AS invalid_timestamp,
    count_if(pts > TIMESTAMP '2027-01-01 00:00:00') AS future_timestamp,
    count_if(status_code <> 200) AS bad_status,
    count_if(country IS NULL OR country NOT IN (SELECT country FROM ip_prefixes)) AS unknown_country,
    count_if(lp IS NULL) AS unknown_service,
    count_if(marketing_source IS NULL OR marketing_source NOT IN (SELECT marketing_source FROM channel_spend)) AS unknown_channel,
    count_if(industry_sector IS NULL OR industry_sector NOT IN
      ('Banking', 'Public Sector', 'Small Business', 'Health', 'Retail', 'Energy', 'Education', 'Logistics')) AS unknown_sector,
    count_if(satisfaction_rating IS NULL OR satisfaction_rating < 1 OR satisfaction_rating > 5) AS bad_rating,
    count_if(converted_to_contract = 1 AND satisfaction_rating < 4) AS converted_low_rating,
    count_if(converted_to_contract NOT IN (0, 1) OR webinar_registration NOT IN (0, 1) OR whitepaper_download NOT IN (0, 1)) AS bad_flag,
    count_if(revenue IS NULL) AS revenue_missing,
    count_if(revenue IS NOT NULL AND revenue <> coalesce(lp, 0) * converted_to_contract) AS revenue_mismatch,
    count_if((webinar_registration = 1 AND request <> '/webinar.php') OR (whitepaper_download = 1 AND request <> '/whitepaper.php')) AS misplaced_engagement,
    count_if(ip_address IS NULL OR country IS NULL
             OR coalesce((SELECT i.country FROM ip_prefixes i WHERE i.prefix = pfx), '') IS DISTINCT FROM country
             OR NOT EXISTS (SELECT 1 FROM ip_prefixes i WHERE i.prefix = pfx)) AS ip_country_mismatch
  FROM parsed
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE violations)
