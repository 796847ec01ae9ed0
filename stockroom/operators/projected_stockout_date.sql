-- First day within a year each material runs out (checked day by day).
WITH use30 AS (
    SELECT material_id, sum(qty_consumed) AS used
    FROM consumption_log
    WHERE log_date BETWEEN CAST(:as_of - INTERVAL 29 DAY AS DATE) AND :as_of
    GROUP BY material_id
),
base AS (
    SELECT m.material_id, CAST(m.current_stock AS DECIMAL(18,4)) AS stock, CAST(u.used AS DECIMAL(18,4)) AS used
    FROM raw_materials m JOIN use30 u ON m.material_id = u.material_id
    WHERE m.current_stock IS NOT NULL AND u.used > 0
),
arrivals AS (
    SELECT material_id, greatest(date_diff('day', :as_of, expected_date), 1) AS arrive_day,
           coalesce(CAST(qty_ordered AS DECIMAL(18,4)), 0) - coalesce(CAST(qty_received AS DECIMAL(18,4)), 0) AS due
    FROM purchase_orders
    WHERE status IN ('Pending', 'In Transit', 'Delayed') AND expected_date IS NOT NULL
),
days AS (SELECT range AS k FROM range(1, 366)),
projected AS (
    SELECT b.material_id, d.k,
           b.stock + coalesce((SELECT sum(a.due) FROM arrivals a WHERE a.material_id = b.material_id AND a.arrive_day <= d.k), 0) AS level_before_use,
           b.used
    FROM base b, days d
),
first_k AS (
    SELECT material_id, min(k) AS k FROM projected WHERE k * used > 30 * level_before_use GROUP BY material_id
)
SELECT b.material_id, CAST(:as_of + CAST(f.k AS INTEGER) AS DATE) AS stockout_date, CAST(f.k AS INTEGER) AS days_to_stockout
FROM base b LEFT JOIN first_k f ON b.material_id = f.material_id
