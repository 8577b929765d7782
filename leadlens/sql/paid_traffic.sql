SELECT * FROM cur WHERE marketing_source IN (SELECT marketing_source FROM paid)
