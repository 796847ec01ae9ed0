-- One alert per PO ever reported Delayed.
SELECT po_id, min(updated_at) AS first_delayed_at, count(DISTINCT update_id) AS delayed_event_count
FROM po_status_updates
WHERE status = 'Delayed'
GROUP BY po_id
