-- Days far above a material's usual daily use.
WITH daily AS (
    SELECT material_id, log_date, sum(qty_consumed) AS total_qty
    FROM consumption_log
    GROUP BY material_id, log_date
    HAVING sum(qty_consumed) IS NOT NULL
), stats AS (
    SELECT *, avg(total_qty) OVER (PARTITION BY material_id) AS mean_qty,
           stddev_pop(total_qty) OVER (PARTITION BY material_id) AS std_qty
    FROM daily
)
SELECT material_id, log_date, total_qty, mean_qty, std_qty
FROM stats
WHERE std_qty > 0 AND total_qty > mean_qty + 3 * std_qty
