SELECT location_id, business_date, line_no, @id(cell['Modifier Id']) AS modifier_selection_id,
       @id(cell['Item Selection Id']) AS item_selection_id, @id(cell['Master Id']) AS modifier_id,
       @text(cell['Modifier']) AS modifier_name, @id(cell['Option Group ID']) AS option_group_id,
       @text(cell['Option Group Name']) AS option_group_name,
       @text(cell['Sales Category']) AS sales_category, @money(cell['Net Price']) AS net_price,
       @quantity(cell['Qty']) AS qty, @boolean(cell['Void?']) AS voided
FROM file_records WHERE kind = 'ModifiersSelectionDetails'
