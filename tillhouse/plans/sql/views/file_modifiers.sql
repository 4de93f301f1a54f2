SELECT * FROM file_modifier_rows
LEFT JOIN (SELECT location_id, business_date, list(item_selection_id) AS lines
           FROM file_items WHERE item_selection_id IS NOT NULL GROUP BY ALL)
    USING (location_id, business_date)
WHERE modifier_selection_id IS NOT NULL
  AND (lines IS NULL OR list_contains(lines, item_selection_id))
