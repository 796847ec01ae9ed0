-- Delayed POs with days overdue and outstanding quantity.
WITH delayed AS (
    SELECT p.po_id, m.name AS material_name, s.name AS supplier_name, p.expected_date,
           date_diff('day', p.expected_date, :as_of) AS days_overdue,
           CAST(CAST(p.qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(p.qty_received AS DECIMAL(18,4)), 0) AS DOUBLE) AS outstanding_qty
    FROM purchase_orders p
    JOIN raw_materials m ON p.material_id = m.material_id
    JOIN suppliers s ON p.supplier_id = s.supplier_id
    WHERE p.status = 'Delayed'
)
SELECT po_id, material_name, supplier_name, expected_date, days_overdue, outstanding_qty
FROM delayed
