-- One row of whole-inventory totals.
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
SELECT count(*) AS total_materials,
       CAST(round(sum(CAST(current_stock AS DECIMAL(18,4)) * CAST(unit_cost AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_inventory_value_inr,
       CAST(round(sum(CAST(current_stock AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_current_stock_qty,
       CAST(round(sum(CAST(open_po_qty AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_open_po_qty,
       CAST(round(sum(CAST(total_available_qty AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_available_qty,
       count(*) FILTER (WHERE total_available_qty <= reorder_level) AS critical_low_count,
       count(*) FILTER (WHERE total_available_qty <= 0.5 * reorder_level) AS danger_count,
       count(DISTINCT warehouse) AS warehouse_count,
       count(DISTINCT category) AS category_count
FROM avail
