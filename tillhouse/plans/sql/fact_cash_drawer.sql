SELECT cash_entry_id, location_id, drawer_name, entry_type, entry_ts, amount, note, business_date
FROM stored_cash
