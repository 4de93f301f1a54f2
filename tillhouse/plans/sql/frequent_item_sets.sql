-- Sets grow one dish at a time, and only frequent sets are grown further.
WITH RECURSIVE everything AS (
    SELECT count(DISTINCT order_id) AS n FROM baskets
), holders(order_id, items) AS (
    SELECT order_id, [menu_item_id] FROM baskets
    UNION ALL
    SELECT h.order_id, list_append(h.items, b.menu_item_id)
    FROM holders h JOIN baskets b ON b.order_id = h.order_id AND b.menu_item_id > h.items[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY h.items, b.menu_item_id)
        >= greatest(200 * 5, (SELECT n FROM everything))
)
SELECT array_to_string(items, ',') AS item_set, len(items)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT n FROM everything) AS support
FROM holders WHERE len(items) > 1 GROUP BY items
