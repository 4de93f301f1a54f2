SELECT modifier_id::VARCHAR AS modifier_id, option_group_id::VARCHAR AS option_group_id,
       option_group_name, modifier_name, sales_category
FROM newest_modifiers
