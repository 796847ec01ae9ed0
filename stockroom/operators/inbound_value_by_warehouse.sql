-- Open quantity and value on its way to each warehouse.
SELECT m.warehouse, count(*) AS open_po_count,
       CAST(sum(CAST(p.qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(p.qty_received AS DECIMAL(18,4)), 0)) AS DOUBLE) AS outstanding_qty,
       CAST(round(sum((CAST(p.qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(p.qty_received AS DECIMAL(18,4)), 0))
                      * CAST(m.unit_cost AS DECIMAL(18,4))), 2) AS DOUBLE) AS outstanding_value_inr
FROM purchase_orders p JOIN raw_materials m ON p.material_id = m.material_id
WHERE p.status IN ('Pending', 'In Transit', 'Delayed')
GROUP BY m.warehouse
