-- Open POs bucketed by age.
SELECT CASE WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE '>90' END AS age_bucket,
       count(*) AS po_count,
       CAST(sum(outstanding) AS DOUBLE) AS outstanding_qty,
       min(order_date) AS oldest_order_date
FROM (
    SELECT date_diff('day', order_date, :as_of) AS age, order_date, (CAST(qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(qty_received AS DECIMAL(18,4)), 0)) AS outstanding
    FROM purchase_orders
    WHERE status IN ('Pending', 'In Transit', 'Delayed')
)
GROUP BY 1
