SELECT *, net_sales::DOUBLE / orders AS avg_check,
       if(guests = 0, 0, net_sales::DOUBLE / guests) AS per_guest
FROM (SELECT location_id, business_date, coalesce(sum(amount), 0)::DECIMAL(22,2) AS gross_sales,
             coalesce(sum(amount - coalesce(discount_amount, 0)), 0)::DECIMAL(22,2) AS net_sales,
             coalesce(sum(amount - discount_amount), 0)::DECIMAL(22,2) AS strict_net_sales,
             count(*) AS orders, coalesce(sum(guest_count), 0)::BIGINT AS guests
      FROM order_rows GROUP BY location_id, business_date)
