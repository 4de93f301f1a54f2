SELECT time_entry_id, employee_id::VARCHAR AS employee_id, job_title AS payroll_category, clock_in,
       clock_out, payable_hours AS hours_worked, location_id, business_date
FROM stored_shifts
