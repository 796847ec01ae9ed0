WITH asked AS (
  SELECT m.material_id, m.supplier_id, lower(m.category) AS category_key, b.qty, t.month::DATE AS month
  FROM raw_materials m
  JOIN (SELECT material_id, sum(qty_consumed::DECIMAL(18,4)) AS qty FROM consumption_log
        WHERE log_date >= DATE '2025-07-01' - 365 AND log_date < DATE '2025-07-01' GROUP BY 1) b USING (material_id)
  CROSS JOIN generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH) t(month)
  WHERE b.qty > 0),
priced AS (
  SELECT *, (SELECT arg_max({'p': p.unit_price}, (p.valid_from, p.price_id)).p FROM price_history p
    WHERE p.material_id = a.material_id AND p.supplier_id = a.supplier_id AND p.valid_from <= a.month) AS price
  FROM asked a)
SELECT n.category_key, n.month, count(*) AS material_count,
  100 * sum(n.qty * n.price::DECIMAL(18,4))::DOUBLE / nullif(sum(n.qty * s.price::DECIMAL(18,4))::DOUBLE, 0) AS price_index
FROM priced n JOIN priced s ON s.material_id = n.material_id AND s.month = DATE '2025-07-01'
WHERE n.price IS NOT NULL AND s.price IS NOT NULL
GROUP BY n.category_key, n.month
