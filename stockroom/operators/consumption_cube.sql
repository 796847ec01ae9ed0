-- Totals over all combinations of warehouse, category and department.
SELECT m.warehouse, m.category, c.department,
       CAST(GROUPING(m.warehouse, m.category, c.department) AS INTEGER) AS grouping_id,
       sum(c.qty_consumed) AS total_qty, count(*) AS entry_count
FROM consumption_log c JOIN raw_materials m ON c.material_id = m.material_id
GROUP BY CUBE (m.warehouse, m.category, c.department)
