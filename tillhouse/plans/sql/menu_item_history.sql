WITH states AS (
    SELECT location_id, menu_item_id, business_date, menu_item_name, menu_group FROM item_rows
    WHERE menu_item_id IS NOT NULL AND menu_item_name IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY location_id, menu_item_id, business_date)
), starts AS (
    SELECT * FROM states
    WINDOW dish AS (PARTITION BY location_id, menu_item_id ORDER BY business_date)
    QUALIFY lag(menu_item_name) OVER dish IS DISTINCT FROM menu_item_name
         OR lag(menu_group) OVER dish IS DISTINCT FROM menu_group
)
SELECT location_id, menu_item_id, (row_number() OVER dish)::INT AS version_no, menu_item_name,
       menu_group, business_date AS effective_from,
       lead(business_date) OVER dish - 1 AS effective_to,
       lead(business_date) OVER dish IS NULL AS is_current
FROM starts WINDOW dish AS (PARTITION BY location_id, menu_item_id ORDER BY business_date)
