-- Raw currency codes on orders and outlets with their normalised form.
SELECT 'pos_orders' AS source, currency AS raw_code, upper(trim(currency, ' ')) AS code, count(*) AS row_count
FROM pos_orders GROUP BY currency
UNION ALL
SELECT 'outlets', currency, upper(trim(currency, ' ')), count(*)
FROM outlets GROUP BY currency
