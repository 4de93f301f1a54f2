SELECT order_id, location_id, business_date, amount, tip,
       CASE WHEN location_id = '4100' AND business_date IN (
                '2024-01-02', '2025-03-22', '2025-03-28', '2025-03-29', '2031-01-01')
            THEN 2 ELSE 1 END AS last_run
FROM order_rows WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY last_run DESC, location_id DESC, business_date DESC, line_no DESC) = 1
