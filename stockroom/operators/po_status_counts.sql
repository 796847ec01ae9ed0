-- POs per recorded status value.
SELECT status, count(*) AS po_count,
       CAST(sum(CAST(qty_ordered AS DECIMAL(18,4))) AS DOUBLE) AS total_qty_ordered,
       CAST(sum(CAST(qty_received AS DECIMAL(18,4))) AS DOUBLE) AS total_qty_received,
       coalesce(status IN ('Pending', 'In Transit', 'Delayed'), false) AS is_open
FROM purchase_orders
GROUP BY status
