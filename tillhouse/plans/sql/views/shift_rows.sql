SELECT time_entry_id, location_id, business_date, line_no, employee_id,
       @text(employee_name) AS employee_name, @text(job_title) AS job_title,
       @time(clock_in) AS clock_in, @time(clock_out) AS clock_out,
       @quantity(payable_hours) AS payable_hours, @money(wage) AS wage,
       @quantity(overtime_hours) AS overtime_hours, @money(non_cash_tips) AS non_cash_tips
FROM time_entries
