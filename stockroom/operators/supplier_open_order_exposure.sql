-- Open POs per PO supplier: count, quantity and value due.
SELECT x.supplier_id, s.name AS supplier_name, s.is_active, x.open_po_count, x.outstanding_qty, x.outstanding_value_inr
FROM (
    SELECT p.supplier_id, count(*) AS open_po_count,
           CAST(sum(CAST(p.qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(p.qty_received AS DECIMAL(18,4)), 0)) AS DOUBLE) AS outstanding_qty,
           CAST(round(sum((CAST(p.qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(p.qty_received AS DECIMAL(18,4)), 0))
                          * CAST(m.unit_cost AS DECIMAL(18,4))), 2) AS DOUBLE) AS outstanding_value_inr
    FROM purchase_orders p LEFT JOIN raw_materials m ON p.material_id = m.material_id
    WHERE p.status IN ('Pending', 'In Transit', 'Delayed')
    GROUP BY p.supplier_id
) x LEFT JOIN suppliers s ON x.supplier_id = s.supplier_id
