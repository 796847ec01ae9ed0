-- Daily totals per material.
SELECT material_id, log_date, sum(qty_consumed) AS total_qty, count(*) AS entry_count
FROM consumption_log
GROUP BY material_id, log_date
