SELECT * FROM forecast
