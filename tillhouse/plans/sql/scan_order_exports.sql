SELECT * FROM file_orders
