-- The PO table with the status feed merged in.
WITH events AS (SELECT DISTINCT * FROM po_status_updates),
state AS (
    SELECT po_id,
           arg_max(status, (updated_at, update_id)) AS status,
           arg_max(qty_received, (updated_at, update_id)) FILTER (WHERE qty_received IS NOT NULL) AS qty_received,
           arg_max(actual_delivery, (updated_at, update_id)) FILTER (WHERE actual_delivery IS NOT NULL) AS actual_delivery
    FROM events
    GROUP BY po_id
)
SELECT p.po_id, p.material_id, p.supplier_id, p.order_date, p.expected_date,
       coalesce(s.actual_delivery, p.actual_delivery) AS actual_delivery,
       p.qty_ordered,
       coalesce(s.qty_received, p.qty_received) AS qty_received,
       coalesce(s.status, p.status) AS status
FROM purchase_orders p LEFT JOIN state s ON p.po_id = s.po_id
