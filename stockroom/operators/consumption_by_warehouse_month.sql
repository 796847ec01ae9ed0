-- Monthly consumption quantity and value per warehouse and category.
WITH per_material AS (
    SELECT material_id, CAST(date_trunc('month', log_date) AS DATE) AS month_start,
           sum(CAST(qty_consumed AS DECIMAL(18,4))) AS qty, count(*) AS n
    FROM consumption_log
    GROUP BY 1, 2
)
SELECT m.warehouse, m.category, p.month_start,
       CAST(sum(p.qty) AS DOUBLE) AS total_qty,
       CAST(round(sum(CAST(p.qty AS DECIMAL(18,4)) * CAST(m.unit_cost AS DECIMAL(18,4))), 2) AS DOUBLE) AS consumption_value_inr,
       sum(p.n) AS entry_count,
       count(*) AS material_count
FROM per_material p JOIN raw_materials m ON p.material_id = m.material_id
GROUP BY m.warehouse, m.category, p.month_start
