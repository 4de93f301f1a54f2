WITH shifts AS (
    SELECT *, strpos(employee_name, ', ') AS comma,
           if(comma = 0, employee_name,
              substr(employee_name, comma + 2) || ' ' || left(employee_name, comma - 1))
               AS server_name
    FROM stored_shifts
), credited AS (
    SELECT s.time_entry_id, o.order_id, o.amount, o.tip
    FROM stored_orders o JOIN shifts s ON s.location_id = o.location_id
        AND s.server_name = o.server_name AND s.clock_in <= o.opened_at
        AND o.opened_at < s.clock_out
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY clock_in DESC, time_entry_id) = 1
)
SELECT time_entry_id, location_id, employee_id, server_name, count(order_id) AS orders,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS sales,
       coalesce(sum(tip), 0)::DECIMAL(22,2) AS tips
FROM shifts LEFT JOIN credited USING (time_entry_id)
GROUP BY ALL
