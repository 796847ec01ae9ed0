-- Rows stored per inventory table.
SELECT 'raw_materials' AS table_name, count(*) AS row_count FROM raw_materials
UNION ALL SELECT 'suppliers', count(*) FROM suppliers
UNION ALL SELECT 'purchase_orders', count(*) FROM purchase_orders
UNION ALL SELECT 'consumption_log', count(*) FROM consumption_log
