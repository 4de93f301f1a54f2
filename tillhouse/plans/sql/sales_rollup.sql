SELECT (3 - bit_count(grouping(location_id, month_start, service_period)))::INT AS depth,
       location_id, month_start, service_period, count(*) AS orders,
       count(*) FILTER (voided) AS voided_orders, coalesce(sum(amount), 0)::DECIMAL(22,2) AS sales,
       coalesce(sum(discount_amount), 0)::DECIMAL(22,2) AS discounts,
       median(duration::DOUBLE) AS median_duration
FROM (SELECT * REPLACE (coalesce(service_period, 'Unspecified') AS service_period),
             date_trunc('month', business_date)::DATE AS month_start
      FROM stored_orders)
GROUP BY ROLLUP (location_id, month_start, service_period)
HAVING count(*) > 0
