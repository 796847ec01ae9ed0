-- A/B/C classes by share of yearly consumption value.
WITH use365 AS (
    SELECT material_id, sum(qty_consumed) AS used
    FROM consumption_log
    WHERE log_date BETWEEN CAST(:as_of - INTERVAL 364 DAY AS DATE) AND :as_of
    GROUP BY material_id
),
valued AS (
    SELECT m.material_id, CAST(u.used AS DECIMAL(18,4)) * CAST(m.unit_cost AS DECIMAL(18,4)) AS value
    FROM raw_materials m JOIN use365 u ON m.material_id = u.material_id
),
ranked AS (
    SELECT material_id, value,
           sum(value) OVER (ORDER BY value DESC, material_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(value) OVER () AS total
    FROM valued
    WHERE value > 0
)
SELECT material_id, CAST(round(value, 2) AS DOUBLE) AS consumption_value_inr,
       CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (cum - value) * 100 < total * 80 THEN 'A'
            WHEN (cum - value) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
