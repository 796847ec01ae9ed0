-- Expedite suggestions for delayed POs with goods still due.
WITH delayed AS (
    SELECT p.po_id, m.name AS material_name, s.name AS supplier_name, p.expected_date,
           date_diff('day', p.expected_date, :as_of) AS days_overdue,
           CAST(CAST(p.qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(p.qty_received AS DECIMAL(18,4)), 0) AS DOUBLE) AS outstanding_qty,
           m.unit_cost
    FROM purchase_orders p
    JOIN raw_materials m ON p.material_id = m.material_id
    JOIN suppliers s ON p.supplier_id = s.supplier_id
    WHERE p.status = 'Delayed'
)
SELECT po_id, supplier_name, material_name, outstanding_qty,
       CAST(round(CAST(outstanding_qty AS DECIMAL(18,4)) * CAST(unit_cost AS DECIMAL(18,4)), 2) AS DOUBLE) AS outstanding_value_inr, days_overdue
FROM delayed
WHERE outstanding_qty > 0
