-- Materials whose supplier id is missing or not in the directory.
SELECT m.material_id, m.name, m.supplier_id,
       CASE WHEN m.supplier_id IS NULL THEN 'missing' ELSE 'unknown' END AS problem,
       CAST(round(CAST(m.current_stock AS DECIMAL(18,4)) * CAST(m.unit_cost AS DECIMAL(18,4)), 2) AS DOUBLE) AS stock_value_inr
FROM raw_materials m
WHERE m.supplier_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.supplier_id = m.supplier_id)
