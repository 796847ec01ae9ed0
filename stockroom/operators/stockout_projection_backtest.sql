WITH dates AS (SELECT stock_date AS d, lead(stock_date) OVER (ORDER BY stock_date) AS e FROM (SELECT DISTINCT stock_date FROM stock_history)),
stock AS (SELECT material_id, stock_date, sum(stock_qty::DECIMAL(18,4)) AS qty FROM stock_history WHERE stock_qty IS NOT NULL GROUP BY 1, 2),
used AS (SELECT d, material_id, sum(qty_consumed::DECIMAL(18,4)) AS qty FROM dates JOIN consumption_log ON log_date BETWEEN d - 29 AND d GROUP BY 1, 2),
due AS (SELECT d, material_id, sum(qty_ordered::DECIMAL(18,4)) AS qty FROM dates JOIN purchase_orders
  ON order_date <= d AND expected_date > d AND expected_date <= e AND (actual_delivery IS NULL OR actual_delivery > d) GROUP BY 1, 2),
checked AS (
  SELECT dates.d, 30 * (a.qty + coalesce(due.qty, 0)) - (e - dates.d) * coalesce(used.qty, 0) < 0 AS projected, b.qty <= 0 AS ran_out
  FROM dates JOIN stock a ON a.stock_date = dates.d AND a.qty > 0
  JOIN stock b ON b.stock_date = e AND b.material_id = a.material_id
  LEFT JOIN used ON used.d = dates.d AND used.material_id = a.material_id
  LEFT JOIN due ON due.d = dates.d AND due.material_id = a.material_id)
SELECT d AS stock_date, count(*) AS checked, count_if(projected)::BIGINT AS projected_out, count_if(ran_out)::BIGINT AS ran_out,
  count_if(projected AND ran_out)::BIGINT AS hits,
  count_if(projected AND ran_out) / nullif(count_if(projected), 0) AS hit_precision,
  count_if(projected AND ran_out) / nullif(count_if(ran_out), 0) AS hit_recall
FROM checked GROUP BY d
