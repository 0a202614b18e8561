WITH latest AS (
    SELECT order_id, outlet_id, order_placed_at, order_ready_at
    FROM pos_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
),
cooked AS (
    SELECT * FROM latest WHERE outlet_id IS NOT NULL AND order_ready_at > order_placed_at
),
instants AS (
    SELECT DISTINCT outlet_id, order_placed_at AS peak_at FROM cooked
),
loads AS (
    SELECT i.outlet_id, i.peak_at, count(*) AS peak_orders
    FROM instants i
    JOIN cooked c ON c.outlet_id = i.outlet_id AND c.order_placed_at <= i.peak_at AND c.order_ready_at > i.peak_at
    GROUP BY ALL
)
SELECT outlet_id, CAST(peak_at AS DATE) AS order_date, peak_orders, peak_at
FROM loads
QUALIFY row_number() OVER (PARTITION BY outlet_id, CAST(peak_at AS DATE) ORDER BY peak_orders DESC, peak_at) = 1
