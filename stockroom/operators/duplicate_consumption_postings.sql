-- Log rows posted more than once.
SELECT log_date, material_id, department, qty_consumed, count(*) AS copies
FROM consumption_log
GROUP BY log_date, material_id, department, qty_consumed
HAVING count(*) >= 2
