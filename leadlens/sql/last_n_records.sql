SELECT * FROM conformed ORDER BY seq DESC LIMIT 500
