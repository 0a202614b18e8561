-- Minutes between lifecycle times of each order's newest state.
WITH latest AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
)
SELECT order_id, outlet_id,
       CAST(date_diff('microsecond', order_placed_at, order_ready_at) AS DOUBLE) / 60000000.0 AS prep_minutes,
       CAST(date_diff('microsecond', order_ready_at, order_delivered_at) AS DOUBLE) / 60000000.0 AS handoff_minutes,
       CAST(date_diff('microsecond', order_placed_at, order_delivered_at) AS DOUBLE) / 60000000.0 AS total_minutes
FROM latest
