SELECT menu_item_id, modifier_id, count(DISTINCT item_selection_id) AS lines_with_modifier,
       lines_sold, count(DISTINCT item_selection_id) / lines_sold AS attach_rate
FROM (SELECT item_selection_id, menu_item_id,
             count(*) OVER (PARTITION BY menu_item_id) AS lines_sold
      FROM stored_items WHERE menu_item_id IS NOT NULL AND voided IS NOT TRUE)
JOIN modifier_rows USING (item_selection_id)
WHERE modifier_id IS NOT NULL AND voided IS NOT TRUE
GROUP BY menu_item_id, modifier_id, lines_sold
