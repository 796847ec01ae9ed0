-- Yearly use relative to stock on hand.
WITH use365 AS (
    SELECT material_id, sum(qty_consumed) AS used
    FROM consumption_log
    WHERE log_date BETWEEN CAST(:as_of - INTERVAL 364 DAY AS DATE) AND :as_of
    GROUP BY material_id
)
SELECT m.material_id, coalesce(u.used, 0) AS qty_consumed_365d, m.current_stock,
       CASE WHEN m.current_stock > 0 THEN coalesce(u.used, 0) / m.current_stock END AS turnover_ratio
FROM raw_materials m LEFT JOIN use365 u ON m.material_id = u.material_id
