-- Open quantity expected per material and week (Monday start).
SELECT material_id, CAST(date_trunc('week', expected_date) AS DATE) AS week_start,
       count(*) AS po_count,
       CAST(sum((CAST(qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(qty_received AS DECIMAL(18,4)), 0))) AS DOUBLE) AS outstanding_qty
FROM purchase_orders
WHERE status IN ('Pending', 'In Transit', 'Delayed') AND expected_date IS NOT NULL
GROUP BY 1, 2
