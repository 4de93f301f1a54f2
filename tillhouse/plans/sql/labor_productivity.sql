SELECT *, sales::DOUBLE / nullif(labor_hours, 0) AS sales_per_hour,
       labor_cost::DOUBLE / nullif(sales, 0) AS labor_share
FROM (SELECT location_id, business_date, coalesce(sum(amount), 0)::DECIMAL(22,2) AS sales,
             coalesce(sum(payable_hours), 0)::DECIMAL(20,2) AS labor_hours,
             round(coalesce(sum(payable_hours::DECIMAL(20,2) * wage), 0), 2)::DECIMAL(22,2)
                 AS labor_cost,
             count(DISTINCT employee_id) AS employees
      FROM (FROM stored_orders UNION ALL BY NAME FROM stored_shifts)
      GROUP BY location_id, business_date)
