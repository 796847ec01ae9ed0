WITH used AS (
  SELECT l.material_id, date_trunc('month', l.log_date)::DATE AS month, l.qty_consumed::DECIMAL(18,4) AS qty, m.unit_cost,
    (SELECT arg_max({'p': p.unit_price}, (p.valid_from, p.price_id)).p FROM price_history p
     WHERE p.material_id = l.material_id AND p.supplier_id = m.supplier_id AND p.valid_from <= l.log_date) AS price
  FROM consumption_log l JOIN raw_materials m USING (material_id)
  WHERE l.qty_consumed IS NOT NULL)
SELECT material_id, month, sum(qty)::DOUBLE AS qty,
  coalesce(sum(qty) FILTER (price IS NOT NULL), 0)::DOUBLE AS priced_qty,
  round(sum(qty * price::DECIMAL(18,4)), 2)::DOUBLE AS day_price_value_inr,
  round(coalesce(sum(qty) FILTER (price IS NOT NULL), 0)::DECIMAL(18,4) * unit_cost::DECIMAL(18,4), 2)::DOUBLE AS unit_cost_value_inr
FROM used GROUP BY material_id, month, unit_cost
