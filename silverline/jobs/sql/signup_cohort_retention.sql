-- Guests of each signup month ordering at each later month offset.
WITH latest AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
), members AS (
  SELECT customer_id, CAST(date_trunc('month', signup_at) AS DATE) AS cohort_month,
         year(signup_at) * 12 + month(signup_at) AS m0
  FROM guests
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month
), active AS (
  SELECT g.cohort_month, CAST(year(o.order_placed_at) * 12 + month(o.order_placed_at) - g.m0 AS INTEGER) AS months_since_signup,
         count(DISTINCT g.customer_id) AS active_guests
  FROM latest o JOIN members g ON g.customer_id = o.customer_id
  WHERE o.order_placed_at IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since_signup, s.cohort_size, a.active_guests
FROM active a JOIN sizes s ON s.cohort_month = a.cohort_month
