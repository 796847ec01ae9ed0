-- Quantity still to arrive per material over open POs.
SELECT material_id,
       CAST(sum(CAST(qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(qty_received AS DECIMAL(18,4)), 0)) AS DOUBLE) AS open_po_qty
FROM purchase_orders
WHERE status IN ('Pending', 'In Transit', 'Delayed')
GROUP BY material_id
