SELECT strftime(ts, '%Y-%m') AS month,
       count_if(request = '/webinar.php') AS webinar_requests,
       CAST(sum(webinar_registration) AS BIGINT) AS webinar_signups,
       count_if(request = '/whitepaper.php') AS whitepaper_requests,
       CAST(sum(whitepaper_download) AS BIGINT) AS whitepaper_downloads
FROM cur GROUP BY 1
