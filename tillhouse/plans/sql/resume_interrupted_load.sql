WITH kept AS (
    SELECT * FROM (
        SELECT location_id, business_date, line_no, 'order' AS kind, order_id AS id, amount
        FROM order_rows
        UNION ALL SELECT location_id, business_date, line_no, 'payment', payment_id, NULL
        FROM payment_details
        UNION ALL SELECT location_id, business_date, line_no, 'item', item_selection_id, NULL
        FROM item_selections
    ) SEMI JOIN order_days USING (location_id, business_date)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY business_date >= '2025-01-01' DESC,
                               location_id DESC, business_date DESC, line_no DESC) = 1
)
SELECT location_id, business_date, if(business_date < '2025-01-01', 1, 3) AS finished_by,
       1::BIGINT AS log_rows, count(*) FILTER (kind = 'order') AS orders,
       count(*) FILTER (kind = 'payment') AS payments,
       count(*) FILTER (kind = 'item') AS item_lines,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS order_amount
FROM order_days LEFT JOIN kept USING (location_id, business_date)
GROUP BY location_id, business_date
