SELECT employee_id::VARCHAR AS employee_id, date_trunc('week', business_date)::DATE AS week_start,
       display_name, count(*) AS shifts, count(DISTINCT location_id) AS stores,
       coalesce(sum(payable_hours), 0)::DECIMAL(20,2) AS hours_worked,
       coalesce(sum(overtime_hours), 0)::DECIMAL(20,2) AS overtime_hours,
       coalesce(sum(non_cash_tips), 0)::DECIMAL(22,2) AS tips,
       round(coalesce(sum(payable_hours::DECIMAL(20,2) * wage), 0), 2)::DECIMAL(22,2) AS base_pay,
       count(*) FILTER ((clock_in < clock_out) IS NOT TRUE) AS broken_shifts,
       count(*) FILTER (shares_time) AS overlapping_shifts
FROM (SELECT *, EXISTS (
          SELECT 1 FROM stored_shifts o
          WHERE o.employee_id = s.employee_id AND o.time_entry_id != s.time_entry_id
            AND s.clock_in < s.clock_out AND o.clock_in < o.clock_out
            AND s.clock_in < o.clock_out AND o.clock_in < s.clock_out) AS shares_time
      FROM stored_shifts s WHERE employee_id IS NOT NULL)
LEFT JOIN (SELECT employee_id, employee_name AS display_name FROM newest_employees)
    USING (employee_id)
GROUP BY ALL
