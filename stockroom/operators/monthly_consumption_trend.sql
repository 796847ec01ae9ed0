-- Monthly totals per material with the preceding month's total.
WITH monthly AS (
    SELECT material_id, CAST(date_trunc('month', log_date) AS DATE) AS month_start, sum(qty_consumed) AS total_qty
    FROM consumption_log
    GROUP BY 1, 2
)
SELECT a.material_id, a.month_start, a.total_qty, b.total_qty AS prev_month_qty
FROM monthly a
LEFT JOIN monthly b
  ON a.material_id = b.material_id AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
