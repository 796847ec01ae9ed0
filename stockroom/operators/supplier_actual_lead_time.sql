-- Stated against actual lead time per PO supplier.
SELECT x.supplier_id, s.avg_lead_days AS stated_lead_days, x.po_count, x.actual_avg_lead_days,
       x.actual_max_lead_days, x.actual_avg_lead_days - s.avg_lead_days AS lead_gap_days
FROM (
    SELECT supplier_id, count(*) AS po_count,
           avg(date_diff('day', order_date, actual_delivery)) AS actual_avg_lead_days,
           max(date_diff('day', order_date, actual_delivery)) AS actual_max_lead_days
    FROM purchase_orders
    WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL AND actual_delivery IS NOT NULL
    GROUP BY supplier_id
) x LEFT JOIN suppliers s ON x.supplier_id = s.supplier_id
