-- Trailing 30-day use per material on each day it is used.
WITH daily AS (
    SELECT material_id, log_date, sum(qty_consumed) AS q, count(*) AS n
    FROM consumption_log
    GROUP BY material_id, log_date
)
SELECT material_id, log_date,
       sum(q) OVER w AS qty_30d,
       sum(n) OVER w AS entries_30d
FROM daily
WINDOW w AS (PARTITION BY material_id ORDER BY log_date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
