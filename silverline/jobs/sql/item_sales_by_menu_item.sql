-- Lines, net units and orders per item on the order lines.
WITH per_item AS (
  SELECT item_id, count(*) AS line_rows, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
         count(DISTINCT order_id) AS orders
  FROM order_items GROUP BY item_id
)
SELECT p.item_id, m.item_name, p.line_rows, p.units, p.orders
FROM per_item p LEFT JOIN menu_items m ON m.item_id = p.item_id
