-- The averages are worked out in whole cents and tenths, so that exact halves stay exact.
SELECT scope,
       '{"revenue":' || revenue || ',"orders":' || orders
       || ',"avg_order_value":' || (cents * 0.01)::DECIMAL(22,2)
       || ',"customers":' || customers || ',"loyalty_members":' || loyalty_members
       || ',"avg_tip_percent":' || (tenths * 0.1)::DECIMAL(22,1)
       || ',"top_items":' || to_json(coalesce(favorites, '')) || '}' AS digest
FROM (SELECT *, coalesce(round((revenue * 100)::BIGINT / nullif(orders, 0)), 0)::BIGINT AS cents,
             coalesce(round(tip_percents * 10 / nullif(orders, 0)), 0)::BIGINT AS tenths
      FROM scope_totals)
LEFT JOIN (SELECT scope, string_agg(item_name || ' (' || times_ordered || ')', ', '
                                    ORDER BY item_rank) AS favorites
           FROM scope_favorites GROUP BY scope) USING (scope)
