WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY menu_item_id) AS holders FROM baskets
)
SELECT a.menu_item_id AS item_a, b.menu_item_id AS item_b, count(*) AS baskets,
       count(*) / a.holders AS confidence_a, count(*) / b.holders AS confidence_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.menu_item_id < b.menu_item_id
GROUP BY a.menu_item_id, b.menu_item_id, a.holders, b.holders
HAVING count(*) >= 5
