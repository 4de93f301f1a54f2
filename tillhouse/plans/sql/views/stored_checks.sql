SELECT check_id,
       CASE WHEN ids IS NULL OR list_contains(ids, order_id) THEN order_id END AS order_id,
       check_number, tab_name, status, dining_option, paid_at, closed_at, amount, tip, gratuity,
       location_id, business_date
FROM daily_checks JOIN (
    SELECT location_id, business_date, list(order_id) FILTER (order_id IS NOT NULL) AS ids
    FROM order_details GROUP BY ALL) USING (location_id, business_date)
QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY location_id DESC, business_date DESC) = 1
