WITH price AS (  -- one price per supplier, material and first day, with its last day
  SELECT *, lead(valid_from, 1, DATE '9999-01-01') OVER (PARTITION BY material_id, supplier_id ORDER BY valid_from) AS until
  FROM (SELECT material_id, supplier_id, valid_from, arg_max({'p': unit_price}, price_id).p AS unit_price
        FROM price_history GROUP BY ALL)),
delivery AS (
  SELECT m.material_id, m.current_stock::DECIMAL(18,4) AS stock, m.unit_cost, r.receipt_date, r.qty::DECIMAL(18,4) AS qty,
    po.supplier_id, po.order_date,
    sum(r.qty::DECIMAL(18,4)) OVER (PARTITION BY m.material_id ORDER BY r.receipt_date DESC, r.receipt_id DESC) AS so_far
  FROM raw_materials m JOIN purchase_orders po USING (material_id) JOIN goods_receipts r USING (po_id)
  WHERE r.qty > 0 AND m.current_stock > 0),
lot AS (
  SELECT d.material_id, d.receipt_date, least(d.qty, d.stock - d.so_far + d.qty)::DECIMAL(18,4) AS qty,
    coalesce(p.unit_price, d.unit_cost)::DECIMAL(18,4) AS price
  FROM delivery d LEFT JOIN price p ON p.material_id = d.material_id AND p.supplier_id = d.supplier_id
    AND d.order_date >= p.valid_from AND d.order_date < p.until
  WHERE d.so_far - d.qty < d.stock),
total AS (
  SELECT material_id, sum(qty) AS covered, min(receipt_date) AS oldest, sum(qty * price) AS worth, bool_or(price IS NULL) AS unknown
  FROM lot GROUP BY material_id)
SELECT m.material_id, (m.current_stock::DECIMAL(18,4) - coalesce(t.covered, 0))::DOUBLE AS uncovered_qty,
  t.oldest AS oldest_receipt_date,
  CASE WHEN t.unknown THEN NULL
    WHEN t.covered = m.current_stock::DECIMAL(18,4) THEN round(t.worth, 2)::DOUBLE
    ELSE round(coalesce(t.worth, 0)
      + (m.current_stock::DECIMAL(18,4) - coalesce(t.covered, 0))::DECIMAL(18,4) * m.unit_cost::DECIMAL(18,4), 2)::DOUBLE
  END AS fifo_value_inr,
  round(m.current_stock::DECIMAL(18,4) * m.unit_cost::DECIMAL(18,4), 2)::DOUBLE AS unit_cost_value_inr
FROM raw_materials m LEFT JOIN total t USING (material_id)
WHERE m.current_stock > 0
