WITH newest AS (
  SELECT DISTINCT order_id, staff_id, outlet_id, CAST(order_placed_at AS DATE) AS order_date, order_placed_at
  FROM pos_orders
  QUALIFY rank() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
), judged AS (
  SELECT n.order_id, n.staff_id, n.outlet_id, n.order_date,
    CASE WHEN s.staff_id IS NULL THEN 'unknown' WHEN n.order_date < s.hired_on THEN 'not_hired_yet'
      WHEN n.order_date > s.left_on THEN 'already_left' END AS finding
  FROM newest n LEFT JOIN staff s USING (staff_id)
  WHERE n.staff_id IS NOT NULL AND n.order_placed_at IS NOT NULL
)
SELECT j.order_id, j.staff_id, j.outlet_id, j.order_date, j.finding, (
    SELECT count(*) FROM staff s
    WHERE s.outlet_id = j.outlet_id AND j.order_date BETWEEN s.hired_on AND coalesce(s.left_on, DATE '9999-12-31')
  ) AS staff_employed
FROM judged j WHERE j.finding IS NOT NULL
