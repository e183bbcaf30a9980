SELECT * FROM attempts WHERE false
