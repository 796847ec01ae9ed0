-- Days each material's availability lasts at recent use.
WITH open_qty AS (
    SELECT material_id,
           sum(CAST(qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(qty_received AS DECIMAL(18,4)), 0)) AS open_exact
    FROM purchase_orders
    WHERE status IN ('Pending', 'In Transit', 'Delayed')
    GROUP BY material_id
),
avail AS (
    SELECT m.material_id, m.name, m.category, m.unit, m.current_stock, m.reorder_level, m.max_stock,
           m.unit_cost, m.supplier_id, m.warehouse,
           CAST(coalesce(o.open_exact, 0) AS DOUBLE) AS open_po_qty,
           CAST(CAST(m.current_stock AS DECIMAL(18,4)) + coalesce(o.open_exact, 0) AS DOUBLE) AS total_available_qty
    FROM raw_materials m LEFT JOIN open_qty o ON m.material_id = o.material_id
),
use30 AS (
    SELECT material_id, sum(qty_consumed) AS used
    FROM consumption_log
    WHERE log_date BETWEEN CAST(:as_of - INTERVAL 29 DAY AS DATE) AND :as_of
    GROUP BY material_id
)
SELECT a.material_id, a.total_available_qty,
       coalesce(u.used, 0) / 30 AS avg_daily_use,
       CASE WHEN coalesce(u.used, 0) / 30 > 0 AND a.total_available_qty IS NOT NULL
            THEN a.total_available_qty / (coalesce(u.used, 0) / 30) END AS days_of_cover
FROM avail a LEFT JOIN use30 u ON a.material_id = u.material_id
