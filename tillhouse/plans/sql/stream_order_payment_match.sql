WITH latest AS (
    SELECT * FROM payment_rows WHERE payment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY location_id DESC, business_date DESC, line_no DESC) = 1
)
SELECT o.order_id, o.location_id, o.opened_at, count(payment_id) AS payments,
       coalesce(sum(p.total), 0)::DECIMAL(22,2) AS paid_total, min(p.paid_at) AS first_paid_at
FROM stored_orders o LEFT JOIN latest p ON p.order_id = o.order_id
    AND status IN ('CAPTURED', 'AUTHORIZED')
    AND p.paid_at >= o.opened_at AND p.paid_at <= o.opened_at + INTERVAL 2 HOUR
GROUP BY ALL
