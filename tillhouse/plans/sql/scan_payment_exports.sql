SELECT * FROM file_payments
