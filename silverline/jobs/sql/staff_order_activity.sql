-- Orders, cancellations and first and last order per staff member.
WITH latest AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
), per_staff AS (
  SELECT staff_id, count(DISTINCT order_id) AS orders,
         CAST(count_if(lower(trim(order_status, ' ')) = 'cancelled') AS BIGINT) AS cancelled_orders,
         min(order_placed_at) AS first_order_at, max(order_placed_at) AS last_order_at
  FROM latest WHERE staff_id IS NOT NULL GROUP BY staff_id
)
SELECT p.staff_id, s.outlet_id, s.role, p.orders, p.cancelled_orders, p.first_order_at, p.last_order_at
FROM per_staff p LEFT JOIN staff s ON s.staff_id = p.staff_id
