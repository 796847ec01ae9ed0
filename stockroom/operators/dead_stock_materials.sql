-- Stocked materials without positive use in the last 90 days.
WITH last_used AS (
    SELECT material_id, max(log_date) AS last_consumed_date
    FROM consumption_log
    WHERE qty_consumed > 0 AND log_date <= :as_of
    GROUP BY material_id
)
SELECT m.material_id, m.name, m.warehouse, m.current_stock,
       CAST(round(CAST(m.current_stock AS DECIMAL(18,4)) * CAST(m.unit_cost AS DECIMAL(18,4)), 2) AS DOUBLE) AS stock_value_inr,
       l.last_consumed_date
FROM raw_materials m LEFT JOIN last_used l ON m.material_id = l.material_id
WHERE m.current_stock > 0
  AND (l.last_consumed_date IS NULL OR l.last_consumed_date < CAST(:as_of - INTERVAL 89 DAY AS DATE))
