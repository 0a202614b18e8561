-- Stated total against the total of the order's lines, per exported order row.
WITH totals AS (
  SELECT order_id, sum(quantity * unit_price) AS computed_items_total
  FROM order_items GROUP BY order_id
)
SELECT o.order_id, o.total_amount, CAST(t.computed_items_total AS DECIMAL(38,2)) AS computed_items_total,
       t.computed_items_total IS NULL OR abs(o.total_amount - t.computed_items_total) > 0.01 AS has_amount_mismatch
FROM pos_orders o LEFT JOIN totals t ON o.order_id = t.order_id
