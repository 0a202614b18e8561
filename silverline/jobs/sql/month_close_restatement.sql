-- Monthly revenue in the book of the month's close and in the current one, each picking an order's newest export.
WITH months AS (
  SELECT DISTINCT CAST(date_trunc('month', order_placed_at) AS DATE) AS month FROM pos_orders WHERE order_placed_at IS NOT NULL
), closed AS (
  SELECT m.month, o.* FROM months m JOIN pos_orders o ON o.exported_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, o.order_id ORDER BY o.exported_at DESC) = 1
), newest AS (
  SELECT CAST(date_trunc('month', order_placed_at) AS DATE) AS month, * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
), counted AS (
  SELECT month, outlet_id, currency, order_placed_at, order_status, total_amount, 1 AS c, 0 AS n FROM closed
  UNION ALL
  SELECT month, outlet_id, currency, order_placed_at, order_status, total_amount, 0, 1 FROM newest
), books AS (
  SELECT outlet_id, month, upper(trim(currency, ' ')) AS currency_code, c, n, total_amount FROM counted
  WHERE date_trunc('month', order_placed_at) = month AND lower(trim(order_status, ' ')) = 'completed'
)
SELECT outlet_id, month, currency_code, CAST(sum(c) AS BIGINT) AS closed_orders, CAST(sum(n) AS BIGINT) AS current_orders,
       CAST(coalesce(sum(total_amount) FILTER (c = 1), 0) AS DECIMAL(24,2)) AS closed_total,
       CAST(coalesce(sum(total_amount) FILTER (n = 1), 0) AS DECIMAL(24,2)) AS current_total,
       CAST(coalesce(sum(total_amount) FILTER (n = 1), 0) - coalesce(sum(total_amount) FILTER (c = 1), 0) AS DECIMAL(25,2)) AS restated_total
FROM books GROUP BY outlet_id, month, currency_code
