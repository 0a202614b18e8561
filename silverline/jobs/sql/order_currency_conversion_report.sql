-- Completed-order revenue per outlet, month and billing currency, stated and in INR,
-- with the share of orders that could not be converted.
WITH rated AS (
  SELECT rate_date, lower(trim(base_code, ' ')) AS b, fetched_at, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
               AND json_type(json_extract(payload, '$."' || lower(trim(base_code, ' ')) || '"')) = 'OBJECT' THEN
         CASE WHEN json_type(json_extract(payload, '$."' || lower(trim(base_code, ' ')) || '".inr')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(payload, '$."' || lower(trim(base_code, ' ')) || '".inr') AS DOUBLE)
              WHEN json_type(json_extract(payload, '$."' || lower(trim(base_code, ' ')) || '".inr')) = 'VARCHAR'
                AND regexp_matches(json_extract_string(payload, '$."' || lower(trim(base_code, ' ')) || '".inr'), '^-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
                THEN TRY_CAST(json_extract_string(payload, '$."' || lower(trim(base_code, ' ')) || '".inr') AS DOUBLE)
         END END AS rate FROM rate_payloads
), ranked AS (
  SELECT * FROM rated
  QUALIFY row_number() OVER (PARTITION BY rate_date, b ORDER BY fetched_at DESC, rate DESC NULLS LAST) = 1
), daily AS (
  SELECT upper(b) AS currency_code, rate AS rate_to_inr, rate_date FROM ranked
  UNION ALL
  SELECT DISTINCT 'INR', 1.0::DOUBLE, rate_date FROM rate_payloads
), latest AS (
  SELECT * FROM pos_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
), conv AS (
  SELECT o.outlet_id, o.order_status, CAST(o.order_placed_at AS DATE) AS order_date,
         upper(trim(o.currency, ' ')) AS currency_code, o.total_amount,
         CAST(o.total_amount AS DOUBLE) * d.rate_to_inr AS amount_inr
  FROM latest o LEFT JOIN daily d
    ON d.currency_code = upper(trim(o.currency, ' ')) AND d.rate_date = CAST(o.order_placed_at AS DATE)
)
SELECT outlet_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, currency_code,
       count(*) AS completed_orders, CAST(sum(total_amount) AS DECIMAL(24,2)) AS stated_revenue,
       count(amount_inr) AS converted_orders, sum(amount_inr) AS revenue_inr,
       CAST(count(*) - count(amount_inr) AS DOUBLE) / count(*) AS unconverted_share
FROM conv WHERE lower(trim(order_status, ' ')) = 'completed' AND order_date IS NOT NULL
GROUP BY outlet_id, date_trunc('month', order_date), currency_code
