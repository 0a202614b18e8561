-- Rate to INR of every fetched payload.
SELECT base_code, rate_date, fetched_at, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
               AND json_type(json_extract(payload, '$."' || lower(trim(base_code, ' ')) || '"')) = 'OBJECT' THEN
         CASE WHEN json_type(json_extract(payload, '$."' || lower(trim(base_code, ' ')) || '".inr')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(payload, '$."' || lower(trim(base_code, ' ')) || '".inr') AS DOUBLE)
              WHEN json_type(json_extract(payload, '$."' || lower(trim(base_code, ' ')) || '".inr')) = 'VARCHAR'
                AND regexp_matches(json_extract_string(payload, '$."' || lower(trim(base_code, ' ')) || '".inr'), '^-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
                THEN TRY_CAST(json_extract_string(payload, '$."' || lower(trim(base_code, ' ')) || '".inr') AS DOUBLE)
         END END AS rate_to_inr FROM rate_payloads
