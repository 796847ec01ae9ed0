-- Top material groups by quantity used since 30 days before as_of.
WITH grouped AS (
    SELECT m.name, m.category, m.unit, m.current_stock, m.unit_cost, s.name AS supplier_name, s.city AS supplier_city,
           sum(CAST(c.qty_consumed AS DECIMAL(18,4))) AS total
    FROM consumption_log c
    JOIN raw_materials m ON c.material_id = m.material_id
    JOIN suppliers s ON m.supplier_id = s.supplier_id
    WHERE c.log_date >= CAST(:as_of - INTERVAL 30 DAY AS DATE)
    GROUP BY m.name, m.category, m.unit, m.current_stock, m.unit_cost, s.name, s.city
)
SELECT name, category, CAST(total AS DOUBLE) AS total_consumed, unit, current_stock, supplier_name, supplier_city,
       CAST(round(CAST(total AS DECIMAL(18,4)) * CAST(unit_cost AS DECIMAL(18,4)), 2) AS DOUBLE) AS consumption_value_inr
FROM grouped
ORDER BY total DESC NULLS LAST, name ASC NULLS FIRST, category ASC NULLS FIRST, unit ASC NULLS FIRST,
         current_stock ASC NULLS FIRST, unit_cost ASC NULLS FIRST, supplier_name ASC NULLS FIRST,
         supplier_city ASC NULLS FIRST
LIMIT :limit
