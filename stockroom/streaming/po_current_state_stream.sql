-- Current state per PO from the whole status feed.
SELECT po_id,
       arg_max(status, (updated_at, update_id)) AS status,
       arg_max(qty_received, (updated_at, update_id)) FILTER (WHERE qty_received IS NOT NULL) AS qty_received,
       arg_max(actual_delivery, (updated_at, update_id)) FILTER (WHERE actual_delivery IS NOT NULL) AS actual_delivery,
       max(updated_at) AS last_updated_at,
       count(DISTINCT update_id) AS event_count
FROM po_status_updates
GROUP BY po_id
