-- Totals, entries and distinct materials per department.
SELECT department, sum(qty_consumed) AS total_qty, count(*) AS entry_count,
       count(DISTINCT material_id) AS material_count
FROM consumption_log
GROUP BY department
