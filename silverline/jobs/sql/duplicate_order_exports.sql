-- Orders exported more than once.
SELECT order_id, count(*) AS export_rows, count(DISTINCT exported_at) AS versions,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM pos_orders GROUP BY order_id HAVING count(*) > 1
