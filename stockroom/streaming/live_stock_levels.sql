WITH opening AS (
  SELECT material_id, sum(stock_qty::DECIMAL(18,4)) AS qty FROM stock_history WHERE stock_date = DATE '2026-05-31' GROUP BY 1),
received AS (
  SELECT p.material_id, sum(r.qty::DECIMAL(18,4)) AS qty
  FROM goods_receipts r JOIN (SELECT DISTINCT po_id, material_id FROM purchase_orders) p USING (po_id)
  WHERE r.receipt_date > DATE '2026-05-31' GROUP BY 1),
used AS (
  SELECT material_id, sum(qty_consumed::DECIMAL(18,4)) AS qty FROM consumption_log WHERE log_date > DATE '2026-05-31' GROUP BY 1)
SELECT m.material_id, o.qty::DOUBLE AS opening_qty, coalesce(r.qty, 0)::DOUBLE AS received_qty, coalesce(u.qty, 0)::DOUBLE AS used_qty,
  (o.qty + coalesce(r.qty, 0) - coalesce(u.qty, 0))::DOUBLE AS current_qty,
  2 * (o.qty + coalesce(r.qty, 0) - coalesce(u.qty, 0)) < m.reorder_level::DECIMAL(18,4) AS is_critical
FROM raw_materials m LEFT JOIN opening o USING (material_id) LEFT JOIN received r USING (material_id) LEFT JOIN used u USING (material_id)
