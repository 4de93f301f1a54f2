SELECT * FROM kept_modifiers
WHERE modifier_id IS NOT NULL AND modifier_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY modifier_id ORDER BY location_id DESC, business_date DESC, line_no) = 1
