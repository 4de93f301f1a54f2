SELECT * FROM modifier_rows m SEMI JOIN order_days USING (location_id, business_date)
WHERE modifier_selection_id IS NOT NULL AND (
    EXISTS (SELECT 1 FROM item_selections i
            WHERE i.location_id = m.location_id AND i.business_date = m.business_date
              AND i.item_selection_id = m.item_selection_id)
    OR NOT EXISTS (SELECT 1 FROM item_selections i
                   WHERE i.location_id = m.location_id AND i.business_date = m.business_date
                     AND i.item_selection_id IS NOT NULL))
