SELECT modifier_selection_id, location_id, business_date, line_no, item_selection_id, modifier_id,
       option_group_id, @text(modifier_name) AS modifier_name,
       @text(option_group_name) AS option_group_name, @text(sales_category) AS sales_category,
       @money(net_price) AS net_price, @quantity(qty) AS qty, @boolean(voided) AS voided
FROM modifier_selections
