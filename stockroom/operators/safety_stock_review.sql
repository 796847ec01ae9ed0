-- Reorder levels against a reorder point with 95% safety stock.
WITH daily AS (
    SELECT material_id, log_date, coalesce(sum(qty_consumed), 0) AS x
    FROM consumption_log
    WHERE log_date BETWEEN CAST(:as_of - INTERVAL 89 DAY AS DATE) AND :as_of
    GROUP BY material_id, log_date
),
moments AS (
    SELECT material_id, sum(x) / 90 AS mean_daily_use,
           sqrt(greatest(sum(x * x) / 90 - (sum(x) / 90) * (sum(x) / 90), 0)) AS std_daily_use
    FROM daily
    GROUP BY material_id
),
base AS (
    SELECT m.material_id, m.supplier_id, s.avg_lead_days, m.reorder_level,
           coalesce(d.mean_daily_use, 0) AS mean_daily_use,
           coalesce(d.std_daily_use, 0) AS std_daily_use
    FROM raw_materials m
    JOIN suppliers s ON m.supplier_id = s.supplier_id
    LEFT JOIN moments d ON m.material_id = d.material_id
    WHERE s.avg_lead_days IS NOT NULL AND s.avg_lead_days >= 0
)
SELECT material_id, supplier_id, avg_lead_days, mean_daily_use, std_daily_use,
       1.645 * std_daily_use * sqrt(avg_lead_days) AS safety_stock,
       mean_daily_use * avg_lead_days + 1.645 * std_daily_use * sqrt(avg_lead_days) AS reorder_point,
       reorder_level,
       reorder_level - (mean_daily_use * avg_lead_days + 1.645 * std_daily_use * sqrt(avg_lead_days)) AS reorder_level_gap
FROM base
