-- Unit prices on INR orders against menu base prices.
WITH latest AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
)
SELECT i.item_id, m.base_price, count(*) AS priced_lines,
       CAST(count_if(i.unit_price <> m.base_price) AS BIGINT) AS off_price_lines,
       min(i.unit_price) AS min_unit_price, max(i.unit_price) AS max_unit_price
FROM order_items i
JOIN latest o ON o.order_id = i.order_id AND upper(trim(o.currency, ' ')) = 'INR'
JOIN menu_items m ON m.item_id = i.item_id
WHERE i.unit_price IS NOT NULL
GROUP BY i.item_id, m.base_price
