SELECT location_id, business_date, count(*) FILTER (kind = 'orders') AS order_details,
       count(*) FILTER (kind = 'payments') AS payment_details,
       count(*) FILTER (kind = 'items') AS item_selections,
       count(*) FILTER (kind = 'modifiers') AS modifier_selections,
       count(*) FILTER (kind = 'shifts') AS time_entries,
       count(*) FILTER (kind = 'cash') AS cash_entries,
       count(*) FILTER (kind = 'tickets') AS kitchen_timings,
       bool_or(kind = 'orders') AS is_loadable
FROM (SELECT location_id, business_date, 'orders' AS kind FROM order_details
      UNION ALL SELECT location_id, business_date, 'payments' FROM payment_details
      UNION ALL SELECT location_id, business_date, 'items' FROM item_selections
      UNION ALL SELECT location_id, business_date, 'modifiers' FROM modifier_selections
      UNION ALL SELECT location_id, business_date, 'shifts' FROM time_entries
      UNION ALL SELECT location_id, business_date, 'cash' FROM cash_entries
      UNION ALL SELECT location_id, business_date, 'tickets' FROM kitchen_timings)
GROUP BY location_id, business_date
