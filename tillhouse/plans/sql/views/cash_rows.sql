SELECT cash_entry_id, location_id, business_date, line_no, @time(entry_ts) AS entry_ts,
       @text(entry_type) AS entry_type, @money(amount) AS amount,
       @text(drawer_name) AS drawer_name, @text(note) AS note
FROM cash_entries
