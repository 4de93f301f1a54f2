SELECT location_id,
       row_number() OVER (PARTITION BY location_id ORDER BY sales DESC, menu_item_name)::INT
           AS item_rank,
       menu_item_name, sales, qty_sold,
       format('${:,.0f}', round_even(sales::DOUBLE, 0)) AS sales_text
FROM (SELECT location_id, menu_item_name, coalesce(sum(net_price), 0)::DECIMAL(22,2) AS sales,
             coalesce(sum(qty), 0)::DECIMAL(20,2) AS qty_sold
      FROM item_rows WHERE menu_item_name IS NOT NULL GROUP BY ALL)
QUALIFY item_rank <= 10
