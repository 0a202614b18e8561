-- Raw order type labels, cleaned, with their row counts.
SELECT o.order_type, CASE WHEN lower(trim(translate(o.order_type, '_-', '  '), ' ')) IN ('dine in', 'dinein') THEN 'dine-in' ELSE lower(trim(translate(o.order_type, '_-', '  '), ' ')) END AS order_type_clean, count(*) AS order_rows
FROM pos_orders o GROUP BY o.order_type
