-- Open POs past their expected date.
SELECT po_id, material_id, supplier_id, status, expected_date,
       date_diff('day', expected_date, :as_of) AS days_overdue,
       CAST(CAST(qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(qty_received AS DECIMAL(18,4)), 0) AS DOUBLE) AS outstanding_qty
FROM purchase_orders
WHERE status IN ('Pending', 'In Transit', 'Delayed') AND expected_date < :as_of
