-- The insight summary without its worded briefing.
SELECT * FROM (
    SELECT location_id, coalesce(sum(amount), 0)::DECIMAL(22,2) AS gross,
           coalesce(sum(amount - discount_amount), 0)::DECIMAL(22,2) AS net, count(*) AS orders,
           net::DOUBLE / count(*) AS avg_check,
           coalesce(net::DOUBLE / nullif(sum(guest_count), 0), 0) AS per_guest
    FROM order_rows GROUP BY location_id)
LEFT JOIN store_leaders USING (location_id)
