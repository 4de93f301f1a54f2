SELECT location_id, business_date, check_id, max(order_id) AS order_id,
       max(check_number) AS check_number, max(tab_name) AS tab_name,
       max(dining_option) AS dining_option, max(paid_at) AS paid_at, max(status) AS status,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount,
       coalesce(sum(tip), 0)::DECIMAL(22,2) AS tip,
       coalesce(sum(gratuity), 0)::DECIMAL(22,2) AS gratuity,
       coalesce(sum(total), 0)::DECIMAL(22,2) AS total
FROM payment_rows WHERE check_id IS NOT NULL
GROUP BY location_id, business_date, check_id
