-- Orders and stated totals per registered guest and currency.
WITH latest AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
)
SELECT customer_id, upper(trim(currency, ' ')) AS currency_code, count(DISTINCT order_id) AS orders,
       CAST(sum(total_amount) AS DECIMAL(24,2)) AS stated_total,
       min(order_placed_at) AS first_order_at, max(order_placed_at) AS last_order_at
FROM latest WHERE customer_id IN (SELECT customer_id FROM guests)
GROUP BY customer_id, upper(trim(currency, ' '))
