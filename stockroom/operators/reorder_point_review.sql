-- Reorder levels against demand over the stated lead time.
WITH use30 AS (
    SELECT material_id, sum(qty_consumed) AS used
    FROM consumption_log
    WHERE log_date BETWEEN CAST(:as_of - INTERVAL 29 DAY AS DATE) AND :as_of
    GROUP BY material_id
)
SELECT m.material_id, m.reorder_level, s.avg_lead_days,
       coalesce(u.used, 0) / 30 AS avg_daily_use,
       coalesce(u.used, 0) / 30 * s.avg_lead_days AS lead_time_demand,
       m.reorder_level - coalesce(u.used, 0) / 30 * s.avg_lead_days AS reorder_gap
FROM raw_materials m
JOIN suppliers s ON m.supplier_id = s.supplier_id
LEFT JOIN use30 u ON m.material_id = u.material_id
WHERE s.avg_lead_days IS NOT NULL
