SELECT * FROM paid_checks
