SELECT location_id, business_date, check_id, coalesce(p.order_id, i.order_id) AS order_id,
       coalesce(p.check_number, i.check_number) AS check_number,
       coalesce(p.tab_name, i.tab_name) AS tab_name,
       coalesce(p.dining_option, i.dining_option) AS dining_option,
       status, paid_at, paid_at AS closed_at, amount, tip, gratuity
FROM paid_checks p FULL JOIN ordered_checks i USING (location_id, business_date, check_id)
