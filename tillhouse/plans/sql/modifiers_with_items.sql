SELECT location_id, business_date, line_no, modifier_selection_id, item_selection_id, modifier_name,
       net_price
FROM kept_modifiers
