-- Days without stock, told from the stock of every single day.
WITH counts AS (
    SELECT material_id, stock_date AS day, sum(CAST(stock_qty AS DECIMAL(18,4))) AS qty
    FROM stock_history WHERE stock_qty IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT material_id, day, sum(qty) AS qty FROM (
        SELECT po.material_id, r.receipt_date AS day, CAST(r.qty AS DECIMAL(18,4)) AS qty
        FROM goods_receipts r JOIN purchase_orders po USING (po_id)
        UNION ALL
        SELECT material_id, log_date, -CAST(qty_consumed AS DECIMAL(18,4)) FROM consumption_log)
    GROUP BY ALL
),
days AS (
    SELECT material_id, CAST(unnest(generate_series(min(day), (SELECT max(stock_date) FROM stock_history), INTERVAL 1 DAY)) AS DATE) AS day
    FROM counts GROUP BY material_id
),
known AS (
    SELECT d.material_id, d.day, coalesce(c.qty, m.qty, 0) AS qty,
           max(c.day) OVER (PARTITION BY d.material_id ORDER BY d.day) AS count_day
    FROM days d LEFT JOIN counts c USING (material_id, day) LEFT JOIN moves m USING (material_id, day)
),
stock AS (
    SELECT material_id, day, sum(qty) OVER (PARTITION BY material_id, count_day ORDER BY day) AS qty FROM known
),
periods AS (
    SELECT material_id, min(day) AS out_from, max(day) AS out_to, count(*) AS days_out
    FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY material_id ORDER BY day) AS INTEGER) AS period
          FROM stock WHERE qty <= 0)
    GROUP BY material_id, period
)
SELECT p.material_id, p.out_from, p.out_to, p.days_out,
       CASE WHEN bool_or(po.expected_date < p.out_from) THEN 'late'
            WHEN count(po.po_id) > 0 THEN 'on the way' ELSE 'not ordered' END AS cause
FROM periods p LEFT JOIN purchase_orders po
  ON po.material_id = p.material_id AND po.order_date < p.out_from
 AND (po.actual_delivery >= p.out_from
      OR (po.actual_delivery IS NULL AND po.status IN ('Pending', 'In Transit', 'Delayed')))
GROUP BY ALL
