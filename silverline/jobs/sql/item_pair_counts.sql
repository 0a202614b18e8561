-- Orders containing both items, per unordered item pair.
WITH baskets AS (SELECT DISTINCT order_id, item_id FROM order_items)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY 1, 2
