-- What the single deliveries of every purchase order add up to.
WITH receipts AS (
    SELECT po_id, receipt_date, coalesce(CAST(qty AS DECIMAL(18,4)), 0) AS qty FROM goods_receipts
),
totals AS (
    SELECT po_id, count(*) FILTER (qty > 0) AS deliveries, min(receipt_date) FILTER (qty > 0) AS first_date,
           sum(qty) AS net
    FROM receipts GROUP BY po_id
),
days AS (
    SELECT po_id, receipt_date, sum(sum(qty)) OVER (PARTITION BY po_id ORDER BY receipt_date) AS so_far
    FROM receipts WHERE receipt_date IS NOT NULL GROUP BY po_id, receipt_date
),
orders AS (
    SELECT p.*, (SELECT min(d.receipt_date) FROM days d
                 WHERE d.po_id = p.po_id AND p.qty_ordered > 0
                   AND d.so_far >= CAST(p.qty_ordered AS DECIMAL(18,4))) AS completed_date
    FROM purchase_orders p
)
SELECT o.po_id, coalesce(t.deliveries, 0) AS delivery_count, t.first_date AS first_receipt_date, o.completed_date,
       date_diff('day', o.order_date, o.completed_date) AS lead_days,
       CAST(coalesce(t.net, 0) AS DOUBLE) AS net_received_qty,
       CAST(coalesce(t.net, 0) - coalesce(CAST(o.qty_received AS DECIMAL(18,4)), 0) AS DOUBLE) AS record_gap_qty
FROM orders o LEFT JOIN totals t ON t.po_id = o.po_id
