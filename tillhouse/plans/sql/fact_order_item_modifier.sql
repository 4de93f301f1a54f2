SELECT modifier_selection_id, item_selection_id, modifier_id::VARCHAR AS modifier_id, modifier_name,
       option_group_name, net_price AS price_delta, qty, voided, location_id, business_date
FROM stored_modifiers
