SELECT * FROM kept_modifiers
QUALIFY row_number() OVER (PARTITION BY modifier_selection_id
                           ORDER BY location_id DESC, business_date DESC, line_no DESC) = 1
