-- The k most consumed materials of each warehouse.
SELECT warehouse, CAST(rank AS INTEGER) AS rank, material_id, name, total_consumed FROM (
    SELECT m.warehouse, m.material_id, m.name, t.total_consumed,
           row_number() OVER (PARTITION BY m.warehouse ORDER BY t.total_consumed DESC, m.material_id) AS rank
    FROM (
        SELECT material_id, sum(qty_consumed) AS total_consumed
        FROM consumption_log
        WHERE log_date >= CAST(:as_of - INTERVAL 30 DAY AS DATE)
        GROUP BY material_id
    ) t JOIN raw_materials m ON t.material_id = m.material_id
    WHERE t.total_consumed IS NOT NULL
)
WHERE rank <= :k
