-- Totals per material over 7-day windows sliding by one day.
SELECT material_id, window_start, CAST(window_start + INTERVAL 7 DAY AS DATE) AS window_end,
       sum(qty_consumed) AS total_qty, count(*) AS entry_count
FROM (
    SELECT material_id, qty_consumed, CAST(log_date - INTERVAL (o) DAY AS DATE) AS window_start
    FROM consumption_log, range(0, 7) r(o)
)
GROUP BY material_id, window_start
