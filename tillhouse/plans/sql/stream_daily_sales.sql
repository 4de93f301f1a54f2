SELECT location_id, business_date, count(*) AS orders,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS gross_sales,
       coalesce(sum(amount - coalesce(discount_amount, 0)), 0)::DECIMAL(22,2) AS net_sales,
       coalesce(sum(guest_count), 0)::BIGINT AS guests
FROM stored_orders GROUP BY location_id, business_date
