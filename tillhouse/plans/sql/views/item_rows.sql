SELECT item_selection_id, location_id, business_date, line_no, order_id, check_id, menu_item_id,
       @whole(order_number) AS order_number, @text(menu_item_name) AS menu_item_name,
       @text(menu_subgroup) AS menu_subgroup, @text(menu_group) AS menu_group,
       @text(menu_name) AS menu_name, @text(sales_category) AS sales_category,
       @text(dining_option) AS dining_option, @text(tab_name) AS tab_name,
       @money(gross_price) AS gross_price, @money(discount) AS discount,
       @money(net_price) AS net_price, @quantity(qty) AS qty, @money(tax) AS tax,
       @boolean(voided) AS voided, @boolean(is_deferred) AS is_deferred,
       @boolean(tax_exempt) AS tax_exempt, @text(tax_mode) AS tax_mode,
       @text(dining_option_tax) AS dining_option_tax
FROM item_selections
