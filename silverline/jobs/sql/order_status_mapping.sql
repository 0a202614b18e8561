-- Raw order status labels, cleaned, with their row counts.
SELECT order_status, lower(trim(order_status, ' ')) AS order_status_clean, count(*) AS order_rows
FROM pos_orders GROUP BY order_status
