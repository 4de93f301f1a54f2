SELECT * FROM store_leaders
