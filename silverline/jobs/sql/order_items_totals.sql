-- Line rows, priced lines and the exact total of priced lines per order.
SELECT order_id, count(*) AS line_rows,
       count(quantity * unit_price) AS priced_lines,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS computed_items_total
FROM order_items GROUP BY order_id
