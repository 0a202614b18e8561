-- Order lines whose item is not on the menu.
SELECT order_id, line_no, item_id FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM menu_items m WHERE m.item_id = i.item_id)
