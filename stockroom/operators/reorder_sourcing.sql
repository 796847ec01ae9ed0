-- The offer to take for each material at or below its reorder level; stock-outs are checked day by day.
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
),
runs_out AS (
    SELECT b.material_id, CAST(:as_of + CAST(f.k AS INTEGER) AS DATE) AS stockout_date, CAST(f.k AS INTEGER) AS days_to_stockout
    FROM base b LEFT JOIN first_k f ON b.material_id = f.material_id
),
open_qty AS (
    SELECT material_id, sum(CAST(qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(qty_received AS DECIMAL(18,4)), 0)) AS qty
    FROM purchase_orders WHERE status IN ('Pending', 'In Transit', 'Delayed') GROUP BY material_id
),
low AS (
    SELECT m.material_id, CAST(m.max_stock AS DECIMAL(18,4)) - available AS order_qty
    FROM (SELECT m.*, CAST(current_stock AS DECIMAL(18,4)) + coalesce(o.qty, 0) AS available
          FROM raw_materials m LEFT JOIN open_qty o USING (material_id)) m
    WHERE available <= CAST(m.reorder_level AS DECIMAL(18,4)) AND CAST(m.max_stock AS DECIMAL(18,4)) > available
),
offers AS (
    SELECT l.material_id, q.supplier_id, q.quote.p AS price, CAST(:as_of + CAST(s.avg_lead_days AS INTEGER) AS DATE) AS arrival,
           r.stockout_date IS NULL OR CAST(:as_of + CAST(s.avg_lead_days AS INTEGER) AS DATE) <= r.stockout_date AS in_time
    FROM low l
    JOIN (SELECT material_id, supplier_id, arg_max({'p': unit_price}, (valid_from, price_id)) AS quote
          FROM price_history WHERE valid_from <= :as_of GROUP BY ALL) q USING (material_id)
    JOIN suppliers s ON s.supplier_id = q.supplier_id AND s.is_active AND s.avg_lead_days IS NOT NULL
    LEFT JOIN runs_out r ON r.material_id = l.material_id
    WHERE q.quote.p IS NOT NULL
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY material_id) AS offer_count,
           row_number() OVER (PARTITION BY material_id ORDER BY NOT in_time, CASE WHEN NOT in_time THEN arrival END, price, arrival, supplier_id) AS place
    FROM offers
)
SELECT l.material_id, CAST(l.order_qty AS DOUBLE) AS order_qty, coalesce(r.offer_count, 0) AS offer_count, r.supplier_id,
       r.price AS unit_price, r.arrival AS arrival_date, r.in_time,
       CAST(round(CAST(l.order_qty AS DECIMAL(18,4)) * CAST(r.price AS DECIMAL(18,4)), 2) AS DOUBLE) AS order_value_inr
FROM low l LEFT JOIN ranked r ON r.material_id = l.material_id AND r.place = 1
