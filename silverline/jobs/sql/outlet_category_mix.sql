-- Lines, net units and orders per outlet and menu category.
WITH latest AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
)
SELECT o.outlet_id, m.category, count(*) AS line_rows,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units, count(DISTINCT i.order_id) AS orders
FROM order_items i JOIN latest o ON o.order_id = i.order_id
LEFT JOIN menu_items m ON m.item_id = i.item_id
GROUP BY o.outlet_id, m.category
