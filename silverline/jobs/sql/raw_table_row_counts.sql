-- Rows in every raw table.
SELECT 'pos_orders' AS table_name, count(*) AS row_count FROM pos_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'outlets', count(*) FROM outlets
UNION ALL SELECT 'menu_items', count(*) FROM menu_items
UNION ALL SELECT 'staff', count(*) FROM staff
UNION ALL SELECT 'guests', count(*) FROM guests
UNION ALL SELECT 'leads', count(*) FROM leads
UNION ALL SELECT 'lead_snapshots', count(*) FROM lead_snapshots
UNION ALL SELECT 'rate_payloads', count(*) FROM rate_payloads
UNION ALL SELECT 'landed_files', count(*) FROM landed_files
