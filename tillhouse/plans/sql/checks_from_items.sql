SELECT * FROM ordered_checks
