-- The sectioned inventory report.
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
, delayed AS (
    SELECT p.po_id, m.name AS material_name, s.name AS supplier_name, p.expected_date,
           date_diff('day', p.expected_date, :as_of) AS days_overdue,
           CAST(CAST(p.qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(p.qty_received AS DECIMAL(18,4)), 0) AS DOUBLE) AS outstanding_qty,
           m.unit_cost
    FROM purchase_orders p
    JOIN raw_materials m ON p.material_id = m.material_id
    JOIN suppliers s ON p.supplier_id = s.supplier_id
    WHERE p.status = 'Delayed'
)
SELECT * FROM (
    SELECT 1 AS section_no, 'summary' AS section, 'summary_highlights' AS kind, metric AS subject, value FROM highlights
    UNION ALL
    SELECT 2, 'alerts', 'critical_stock_alerts', a.material_id, a.current_stock FROM avail a WHERE 2 * a.current_stock < a.reorder_level
    UNION ALL
    SELECT 2, 'alerts', 'delayed_po_alerts', po_id, CAST(days_overdue AS DOUBLE) FROM delayed
    UNION ALL
    SELECT 3, 'actions', 'reorder_actions', a.material_id, CAST(CASE WHEN CAST(a.max_stock AS DECIMAL(18,4)) - CAST(a.total_available_qty AS DECIMAL(18,4)) < 0 THEN 0
            ELSE CAST(a.max_stock AS DECIMAL(18,4)) - CAST(a.total_available_qty AS DECIMAL(18,4)) END AS DOUBLE) FROM avail a WHERE 2 * a.current_stock < a.reorder_level
    UNION ALL
    SELECT 3, 'actions', 'expedite_actions', po_id, outstanding_qty FROM delayed WHERE outstanding_qty > 0
)
ORDER BY section_no, kind, subject
