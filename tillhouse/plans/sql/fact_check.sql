SELECT * FROM stored_checks
