-- Every material with the five stock-level flags.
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
SELECT material_id, warehouse, total_available_qty,
       coalesce(total_available_qty <= reorder_level, false) AS low_available,
       coalesce(total_available_qty <= 0.5 * reorder_level, false) AS danger,
       coalesce(current_stock <= reorder_level, false) AS low_on_hand,
       coalesce(2 * current_stock < reorder_level, false) AS critical,
       coalesce(current_stock > max_stock, false) AS excess
FROM avail
