-- POs placed with another supplier than the material's.
SELECT p.po_id, p.material_id, p.supplier_id AS po_supplier_id, m.supplier_id AS material_supplier_id, p.status
FROM purchase_orders p JOIN raw_materials m ON p.material_id = m.material_id
WHERE p.supplier_id <> m.supplier_id
