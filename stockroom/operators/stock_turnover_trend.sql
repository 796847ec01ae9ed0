WITH stock AS (
  SELECT lower(category) AS k, stock_date AS d, sum(stock_qty::DECIMAL(18,4) * unit_cost::DECIMAL(18,4))::DOUBLE AS v
  FROM stock_history JOIN raw_materials USING (material_id) GROUP BY 1, 2),
used AS (
  SELECT lower(category) AS k, log_date AS d, sum(qty_consumed::DECIMAL(18,4) * unit_cost::DECIMAL(18,4))::DOUBLE AS v
  FROM consumption_log JOIN raw_materials USING (material_id) GROUP BY 1, 2),
trend AS (
  SELECT s.k, s.d, s.v, s.d >= (SELECT min(stock_date) FROM stock_history) + 365 AS whole_year,
    coalesce((SELECT sum(u.v) FROM used u WHERE u.k IS NOT DISTINCT FROM s.k AND u.d BETWEEN s.d - 364 AND s.d), 0) AS used,
    (SELECT avg(o.v) FROM stock o WHERE o.k IS NOT DISTINCT FROM s.k AND o.d BETWEEN s.d - 365 AND s.d) AS average
  FROM stock s)
SELECT k AS category_key, d AS stock_date, v AS stock_value_inr,
  CASE WHEN whole_year THEN used END AS used_value_inr,
  CASE WHEN whole_year THEN average END AS avg_stock_value_inr,
  CASE WHEN whole_year AND average > 0 THEN used / average END AS turnover
FROM trend
