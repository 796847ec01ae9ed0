-- Materials supplied by inactive suppliers.
WITH open_qty AS (
    SELECT material_id,
           sum(CAST(qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(qty_received AS DECIMAL(18,4)), 0)) AS open_exact
    FROM purchase_orders
    WHERE status IN ('Pending', 'In Transit', 'Delayed')
    GROUP BY material_id
),
avail AS (
    SELECT m.material_id, m.name, m.category, m.unit, m.current_stock, m.reorder_level, m.max_stock,
           m.unit_cost, m.supplier_id, m.warehouse,
           CAST(coalesce(o.open_exact, 0) AS DOUBLE) AS open_po_qty,
           CAST(CAST(m.current_stock AS DECIMAL(18,4)) + coalesce(o.open_exact, 0) AS DOUBLE) AS total_available_qty
    FROM raw_materials m LEFT JOIN open_qty o ON m.material_id = o.material_id
)
SELECT a.material_id, a.name, a.supplier_id, s.name AS supplier_name, a.current_stock,
       a.open_po_qty, a.total_available_qty, a.total_available_qty <= a.reorder_level AS is_low
FROM avail a JOIN suppliers s ON a.supplier_id = s.supplier_id
WHERE s.is_active = false
