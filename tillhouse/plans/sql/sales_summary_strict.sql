SELECT location_id, coalesce(sum(amount), 0)::DECIMAL(22,2) AS gross_sales,
       coalesce(sum(amount - discount_amount), 0)::DECIMAL(22,2) AS net_sales, count(*) AS orders,
       coalesce(sum(guest_count), 0)::BIGINT AS guests, net_sales::DOUBLE / count(*) AS avg_check,
       coalesce(net_sales::DOUBLE / nullif(guests, 0), 0) AS per_guest
FROM order_rows GROUP BY location_id
