SELECT location_id, count(DISTINCT business_date) AS business_days,
       count(*) FILTER (kind = 'OrderDetails') AS days_with_order_file,
       min(business_date) AS first_day, max(business_date) AS last_day
FROM located_files WHERE location_id IS NOT NULL GROUP BY location_id
