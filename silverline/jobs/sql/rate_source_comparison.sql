-- The sales system's last rate to INR per currency and day, beside the fetched one.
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
), record AS (
  SELECT unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS r
  FROM nightly_exports
  WHERE source_table = 'currency_conversion_rates' AND json_valid(body) AND json_type(body) = 'ARRAY'
), stated AS (
  SELECT upper(trim(json_extract_string(r, '$.from_currency'), ' ')) AS currency_code,
         try_strptime(json_extract_string(r, '$.effective_at'), '%Y-%m-%dT%H:%M:%S') AS effective_at,
         CAST(json_extract(r, '$.rate') AS DOUBLE) AS rate
  FROM record
  WHERE upper(trim(json_extract_string(r, '$.to_currency'), ' ')) = 'INR'
    AND json_type(json_extract(r, '$.rate')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
), last AS (
  SELECT currency_code, CAST(effective_at AS DATE) AS rate_date, rate AS exported_rate FROM stated
  WHERE currency_code IS NOT NULL AND effective_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY currency_code, CAST(effective_at AS DATE) ORDER BY effective_at DESC, rate DESC) = 1
)
SELECT currency_code, rate_date, exported_rate, rate_to_inr AS fetched_rate, exported_rate / nullif(rate_to_inr, 0) AS rate_ratio
FROM last LEFT JOIN daily USING (currency_code, rate_date)
