-- Validity intervals of every distinct status event.
SELECT update_id, po_id, status, qty_received, actual_delivery,
       updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to,
       lead(update_id) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM po_status_updates)
WINDOW w AS (PARTITION BY po_id ORDER BY updated_at, update_id)
