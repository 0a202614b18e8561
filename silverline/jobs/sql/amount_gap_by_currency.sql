-- Amount mismatches and the signed gap per billing currency, newest exports only.
WITH latest AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
), totals AS (
  SELECT order_id, sum(quantity * unit_price) AS computed
  FROM order_items GROUP BY order_id
), rec AS (
  SELECT upper(trim(o.currency, ' ')) AS currency_code, o.total_amount, t.computed,
         t.computed IS NULL OR abs(o.total_amount - t.computed) > 0.01 AS flag
  FROM latest o LEFT JOIN totals t ON o.order_id = t.order_id
)
SELECT currency_code, count(*) AS orders, CAST(count_if(flag) AS BIGINT) AS mismatched,
       CAST(count_if(flag IS NULL) AS BIGINT) AS unknown,
       CAST(sum(total_amount - computed) AS DECIMAL(38,2)) AS gap_total
FROM rec GROUP BY currency_code
