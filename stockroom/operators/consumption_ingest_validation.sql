-- Quarantined consumption rows with the first failed rule.
SELECT * FROM (
    SELECT c.log_date, c.material_id, c.department, c.qty_consumed,
           CASE WHEN c.qty_consumed IS NULL THEN 'null_quantity'
                WHEN NOT EXISTS (SELECT 1 FROM raw_materials m WHERE m.material_id = c.material_id) THEN 'unknown_material'
                WHEN c.log_date > :as_of THEN 'future_date' END AS reason
    FROM consumption_log c
)
WHERE reason IS NOT NULL
