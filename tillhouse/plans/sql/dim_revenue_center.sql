SELECT location_id || ':' || center_name AS center_id, center_name, dining_area, service_period
FROM (SELECT location_id, business_date, coalesce(revenue_center, 'Unspecified') AS center_name,
             dining_area, service_period, min(line_no) AS first_line
      FROM order_rows
      GROUP BY location_id, business_date, revenue_center, dining_area, service_period)
QUALIFY row_number() OVER (
    PARTITION BY location_id, center_name ORDER BY business_date DESC, first_line DESC) = 1
