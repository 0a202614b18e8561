-- Exported orders without any order line.
SELECT order_id, count(*) AS export_rows FROM pos_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
GROUP BY order_id
