-- The ingested table holds every accepted row unchanged.
SELECT log_date, material_id, department, qty_consumed FROM consumption_log
