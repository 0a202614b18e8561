-- Rates and daily revenues far from the median of the 28 days before.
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
         CAST(o.total_amount AS DOUBLE) * d.rate_to_inr AS amount_inr
  FROM latest o LEFT JOIN daily d
    ON d.currency_code = upper(trim(o.currency, ' ')) AND d.rate_date = CAST(o.order_placed_at AS DATE)
), series AS (
  SELECT 'rate' AS series, currency_code AS name, rate_date AS day, rate_to_inr AS value
  FROM daily WHERE currency_code <> 'INR' AND rate_to_inr IS NOT NULL
  UNION ALL
  SELECT 'revenue', CAST(outlet_id AS VARCHAR), order_date, sum(amount_inr)
  FROM conv WHERE lower(trim(order_status, ' ')) = 'completed' AND order_date IS NOT NULL AND outlet_id IS NOT NULL
  GROUP BY outlet_id, order_date HAVING sum(amount_inr) IS NOT NULL
), middles AS (
  SELECT s.series, s.name, s.day, s.value, median(p.value) AS expected, list(p.value) AS earlier
  FROM series s JOIN series p ON p.series = s.series AND p.name = s.name AND p.day BETWEEN s.day - 28 AND s.day - 1
  GROUP BY s.series, s.name, s.day, s.value HAVING count(*) >= 7
), spreads AS (
  SELECT series, name, day, value, expected, list_median([abs(x - expected) FOR x IN earlier]) AS spread FROM middles
)
SELECT * FROM spreads WHERE abs(value - expected) > 5 * spread AND abs(value - expected) > 0.05 * abs(expected)
