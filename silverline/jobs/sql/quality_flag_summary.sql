-- True, false and NULL counts of the seven quality flags.
WITH totals AS (
  SELECT order_id, sum(quantity * unit_price) AS computed_items_total
  FROM order_items GROUP BY order_id
), audit AS (
  SELECT o.order_id, o.order_type,
       CASE WHEN lower(trim(translate(o.order_type, '_-', '  '), ' ')) IN ('dine in', 'dinein') THEN 'dine-in' ELSE lower(trim(translate(o.order_type, '_-', '  '), ' ')) END AS order_type_clean,
       o.order_status, lower(trim(o.order_status, ' ')) AS order_status_clean,
       o.order_placed_at IS NULL AS has_missing_placed_time,
       lower(trim(o.order_status, ' ')) = 'cancelled' AND o.order_delivered_at IS NOT NULL AS has_cancelled_but_delivered,
       coalesce(o.order_delivered_at < o.order_ready_at, false) AS has_illogical_lifecycle_times,
       upper(trim(o.currency, ' ')) <> upper(trim(u.currency, ' ')) AS has_currency_mismatch,
       o.total_amount, CAST(t.computed_items_total AS DECIMAL(38,2)) AS computed_items_total,
       t.computed_items_total IS NULL OR abs(o.total_amount - t.computed_items_total) > 0.01 AS has_amount_mismatch
  FROM pos_orders o
  LEFT JOIN outlets u ON o.outlet_id = u.outlet_id
  LEFT JOIN totals t ON o.order_id = t.order_id
), lines AS (
  SELECT quantity = 0 AS has_zero_quantity, quantity < 0 AS has_negative_quantity FROM order_items
), long_flags AS (
  SELECT 'has_missing_placed_time' AS flag, has_missing_placed_time AS v FROM audit
  UNION ALL SELECT 'has_cancelled_but_delivered', has_cancelled_but_delivered FROM audit
  UNION ALL SELECT 'has_illogical_lifecycle_times', has_illogical_lifecycle_times FROM audit
  UNION ALL SELECT 'has_currency_mismatch', has_currency_mismatch FROM audit
  UNION ALL SELECT 'has_amount_mismatch', has_amount_mismatch FROM audit
  UNION ALL SELECT 'has_zero_quantity', has_zero_quantity FROM lines
  UNION ALL SELECT 'has_negative_quantity', has_negative_quantity FROM lines
)
SELECT flag, CAST(count_if(v) AS BIGINT) AS true_rows, CAST(count_if(NOT v) AS BIGINT) AS false_rows,
       CAST(count_if(v IS NULL) AS BIGINT) AS null_rows
FROM long_flags GROUP BY flag
