-- Three headline figures with display text.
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
, summary AS (
    SELECT CAST(count(*) AS DOUBLE) AS total_materials,
           CAST(round(sum(CAST(current_stock AS DECIMAL(18,4)) * CAST(unit_cost AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_inventory_value_inr,
           CAST(count(*) FILTER (WHERE total_available_qty <= reorder_level) AS DOUBLE) AS critical_low_count
    FROM avail
), highlights AS (
    SELECT 'total_materials' AS metric, total_materials AS value,
           CAST(CAST(total_materials AS BIGINT) AS VARCHAR) AS display FROM summary
    UNION ALL
    SELECT 'total_inventory_value_inr', total_inventory_value_inr,
           '₹' || format('{:,.2f}', total_inventory_value_inr) FROM summary
    UNION ALL
    SELECT 'critical_low_count', critical_low_count,
           CAST(CAST(critical_low_count AS BIGINT) AS VARCHAR) FROM summary
)
SELECT metric, value, display FROM highlights
