WITH exports AS (
  SELECT DISTINCT order_id, exported_at, lower(trim(order_status, ' ')) AS status, order_delivered_at IS NOT NULL AS delivered
  FROM pos_orders
), judged AS (
  SELECT e.order_id, e.exported_at AS violated_at,
    CASE
      WHEN e.status = 'completed' AND bool_or(p.status = 'cancelled') THEN 'reopened'
      WHEN e.status = 'cancelled' AND arg_max(coalesce(p.status, ''), p.exported_at) <> 'cancelled' AND bool_or(p.delivered)
        THEN 'cancelled_after_delivery'
      WHEN NOT e.delivered AND arg_max(p.delivered, p.exported_at) THEN 'delivery_withdrawn'
    END AS rule,
    nullif(arg_max(coalesce(p.status, '-'), p.exported_at), '-') AS old_status, e.status AS new_status
  FROM exports e JOIN exports p ON p.order_id = e.order_id AND p.exported_at < e.exported_at
  GROUP BY e.order_id, e.exported_at, e.status, e.delivered
)
SELECT * FROM judged WHERE rule IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY violated_at) = 1
