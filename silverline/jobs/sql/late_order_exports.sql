-- Exports arriving more than seven days after the order was placed.
SELECT DISTINCT order_id, exported_at, order_placed_at,
       CAST(date_diff('microsecond', order_placed_at, exported_at) AS DOUBLE) / 86400000000.0 AS delay_days
FROM pos_orders
WHERE order_placed_at IS NOT NULL
  AND date_diff('microsecond', order_placed_at, exported_at) > 7 * 86400000000
