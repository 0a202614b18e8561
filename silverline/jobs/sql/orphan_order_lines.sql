-- Order lines pointing to no exported order.
SELECT order_id, line_no, item_id, quantity, unit_price FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM pos_orders o WHERE o.order_id = i.order_id)
