SELECT * FROM daily_checks
