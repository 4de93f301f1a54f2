SELECT location_id, dining_option, coalesce(sum(amount), 0)::DECIMAL(22,2) AS sales,
       row_number() OVER (PARTITION BY location_id ORDER BY sales DESC, dining_option)::INT
           AS sales_rank
FROM order_rows WHERE dining_option IS NOT NULL
GROUP BY location_id, dining_option
