WITH months AS (
    SELECT scope, date_trunc('month', order_date)::DATE AS month_start, count(*) AS orders,
           coalesce(sum(amount), 0)::DOUBLE / count(*) AS avg_order_value
    FROM scoped_orders WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, 100 * (m.avg_order_value - p.avg_order_value) / nullif(p.avg_order_value, 0)
           AS change_percent
FROM months m
LEFT JOIN months p ON p.scope = m.scope AND p.month_start = m.month_start - INTERVAL 1 MONTH
