SELECT * FROM conformed
