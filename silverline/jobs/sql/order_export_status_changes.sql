-- Status moves between consecutive exports of an order.
WITH exports AS (
  SELECT DISTINCT order_id, exported_at, lower(trim(order_status, ' ')) AS status FROM pos_orders
), pairs AS (
  SELECT lag(status) OVER w AS old_status, status AS new_status, row_number() OVER w AS n
  FROM exports WINDOW w AS (PARTITION BY order_id ORDER BY exported_at)
)
SELECT old_status, new_status, count(*) AS transitions FROM pairs WHERE n > 1 GROUP BY old_status, new_status
