-- Reorder suggestions gathered per supplier.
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
, actions AS (
    SELECT a.supplier_id, a.unit_cost, CAST(CASE WHEN CAST(a.max_stock AS DECIMAL(18,4)) - CAST(a.total_available_qty AS DECIMAL(18,4)) < 0 THEN 0
            ELSE CAST(a.max_stock AS DECIMAL(18,4)) - CAST(a.total_available_qty AS DECIMAL(18,4)) END AS DOUBLE) AS suggested_qty
    FROM avail a
    WHERE 2 * a.current_stock < a.reorder_level
)
SELECT x.supplier_id, s.name AS supplier_name, s.is_active, x.material_count,
       x.total_suggested_qty, x.total_suggested_value_inr
FROM (
    SELECT supplier_id, count(*) AS material_count,
           CAST(sum(CAST(suggested_qty AS DECIMAL(18,4))) AS DOUBLE) AS total_suggested_qty,
           CAST(round(sum(CAST(suggested_qty AS DECIMAL(18,4)) * CAST(unit_cost AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_suggested_value_inr
    FROM actions
    GROUP BY supplier_id
) x LEFT JOIN suppliers s ON x.supplier_id = s.supplier_id
