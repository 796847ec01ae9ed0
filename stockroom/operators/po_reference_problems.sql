-- POs naming unknown materials or suppliers, or no supplier.
SELECT po_id, 'unknown_material' AS problem, material_id, supplier_id, status
FROM purchase_orders p
WHERE NOT EXISTS (SELECT 1 FROM raw_materials m WHERE m.material_id = p.material_id)
UNION ALL
SELECT po_id, 'missing_supplier', material_id, supplier_id, status
FROM purchase_orders
WHERE supplier_id IS NULL
UNION ALL
SELECT po_id, 'unknown_supplier', material_id, supplier_id, status
FROM purchase_orders p
WHERE supplier_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.supplier_id = p.supplier_id)
