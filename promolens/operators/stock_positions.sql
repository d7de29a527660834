SELECT * FROM pos_city
