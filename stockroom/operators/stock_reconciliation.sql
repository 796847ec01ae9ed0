-- Changes between stock counts that receipts and usage do not explain.
WITH counts AS (
    SELECT material_id, stock_date, sum(CAST(stock_qty AS DECIMAL(18,4))) AS qty
    FROM stock_history WHERE stock_qty IS NOT NULL GROUP BY material_id, stock_date
),
periods AS (
    SELECT material_id, lag(stock_date) OVER w AS period_start, stock_date AS period_end,
           lag(qty) OVER w AS opening, qty AS closing
    FROM counts WINDOW w AS (PARTITION BY material_id ORDER BY stock_date)
),
moves AS (
    SELECT m.material_id, r.receipt_date AS day, CAST(r.qty AS DECIMAL(18,4)) AS received, NULL AS used
    FROM goods_receipts r JOIN (SELECT DISTINCT po_id, material_id FROM purchase_orders) m ON m.po_id = r.po_id
    UNION ALL
    SELECT material_id, log_date, NULL, CAST(qty_consumed AS DECIMAL(18,4)) FROM consumption_log
),
sums AS (
    SELECT p.material_id, p.period_start, p.period_end, p.opening, p.closing,
           coalesce(sum(m.received), 0) AS received, coalesce(sum(m.used), 0) AS used
    FROM periods p LEFT JOIN moves m
      ON m.material_id = p.material_id AND m.day > p.period_start AND m.day <= p.period_end
    WHERE p.period_start IS NOT NULL
    GROUP BY ALL
)
SELECT material_id, period_start, period_end, CAST(opening AS DOUBLE) AS opening_qty,
       CAST(received AS DOUBLE) AS received_qty, CAST(used AS DOUBLE) AS used_qty,
       CAST(closing AS DOUBLE) AS closing_qty,
       CAST(closing - opening - received + used AS DOUBLE) AS unexplained_qty
FROM sums
