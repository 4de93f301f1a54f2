SELECT location_id, top_item, leading_channel, best_channel
FROM (SELECT location_id, first(menu_item_name ORDER BY sales DESC, menu_item_name) AS top_item
      FROM (SELECT location_id, menu_item_name, coalesce(sum(net_price), 0) AS sales
            FROM item_rows WHERE menu_item_name IS NOT NULL GROUP BY ALL)
      GROUP BY location_id)
FULL JOIN (SELECT location_id, min(order_source) AS leading_channel,
                  first(order_source ORDER BY sales DESC, order_source) AS best_channel
           FROM (SELECT location_id, order_source, coalesce(sum(amount), 0) AS sales
                 FROM order_rows WHERE order_source IS NOT NULL GROUP BY ALL)
           GROUP BY location_id) USING (location_id)
