SELECT * FROM cur
