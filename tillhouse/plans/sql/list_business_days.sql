SELECT location_id, business_date, count(*) AS file_count,
       count(*) FILTER (kind = 'OrderDetails') > 0 AS has_order_file,
       row_number() OVER (PARTITION BY location_id ORDER BY business_date DESC)::INT AS recency_rank
FROM located_files WHERE business_date IS NOT NULL
GROUP BY location_id, business_date
