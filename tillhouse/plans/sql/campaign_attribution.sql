WITH sent AS (
    SELECT DISTINCT * FROM campaign_messages WHERE campaign IS NOT NULL
), credited AS (
    SELECT message_id, guest_order_id, amount, order_date - sent_date AS waited
    FROM guest_orders o JOIN sent m ON m.customer_id = o.customer_id AND status = 'OPENED'
        AND order_date - sent_date BETWEEN 0 AND 7
    QUALIFY row_number() OVER (
        PARTITION BY guest_order_id ORDER BY sent_date DESC, message_id DESC) = 1
)
SELECT campaign, count(DISTINCT message_id) AS messages, count(guest_order_id) AS attributed_orders,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS attributed_spend,
       avg(waited) AS avg_days_to_purchase
FROM sent LEFT JOIN credited USING (message_id) GROUP BY campaign
