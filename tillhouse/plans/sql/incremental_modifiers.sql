WITH kept AS (
    SELECT * FROM (
        SELECT false AS is_final, * FROM file_modifier_rows WHERE modifier_selection_id IS NOT NULL
        UNION ALL BY NAME SELECT true AS is_final, * FROM file_modifiers
    ) SEMI JOIN file_orders USING (location_id, business_date)
), winners AS (
    SELECT is_final, 'fact_order_item_modifier' AS table_name, modifier_selection_id AS id,
           item_selection_id, modifier_id, modifier_name, option_group_name, net_price, qty, voided,
           location_id, business_date
    FROM kept
    QUALIFY row_number() OVER (PARTITION BY is_final, modifier_selection_id
                               ORDER BY location_id DESC, business_date DESC, line_no DESC) = 1
    UNION ALL BY NAME
    SELECT is_final, 'dim_modifier' AS table_name, modifier_id AS id, modifier_id, modifier_name,
           option_group_id, option_group_name, sales_category
    FROM kept WHERE modifier_id IS NOT NULL AND modifier_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_final, modifier_id
                               ORDER BY location_id DESC, business_date DESC, line_no) = 1
)
SELECT early.table_name, early.id::VARCHAR AS row_key,
       CASE WHEN late.id IS NULL THEN 'removed'
            WHEN late IS DISTINCT FROM early THEN 'changed' ELSE 'unchanged' END AS outcome,
       late.item_selection_id, late.modifier_id::VARCHAR AS modifier_id, late.modifier_name,
       late.option_group_id::VARCHAR AS option_group_id, late.option_group_name,
       late.sales_category, late.net_price AS price_delta, late.qty, late.voided, late.location_id,
       late.business_date
FROM (SELECT * EXCLUDE (is_final) FROM winners WHERE NOT is_final) early
LEFT JOIN (SELECT * EXCLUDE (is_final) FROM winners WHERE is_final) late
    ON late.table_name = early.table_name AND late.id = early.id
