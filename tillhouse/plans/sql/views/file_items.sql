SELECT location_id, business_date, line_no, @id(cell['Item Selection Id']) AS item_selection_id,
       @id(cell['Check Id']) AS check_id, @id(cell['Item Id']) AS menu_item_id,
       @text(cell['Menu Item']) AS menu_item_name, @money(cell['Net Price']) AS net_price
FROM file_records WHERE kind = 'ItemSelectionDetails'
