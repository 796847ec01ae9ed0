-- Forecast use over the 30 days after as_of: the 365-day average daily use times 30.
WITH history AS (
    SELECT material_id, sum(qty_consumed) AS used, min(log_date) AS first_day
    FROM consumption_log
    WHERE log_date BETWEEN CAST(:as_of - INTERVAL 364 DAY AS DATE) AND :as_of
    GROUP BY material_id
)
SELECT m.material_id, m.name, m.unit,
       CAST(:as_of + INTERVAL 1 DAY AS DATE) AS forecast_from,
       CAST(:as_of + INTERVAL 30 DAY AS DATE) AS forecast_to,
       coalesce(h.used, 0) / 365 AS avg_daily_use,
       greatest(coalesce(h.used, 0) / 365 * 30, 0) AS forecast_qty,
       CAST(coalesce(date_diff('day', h.first_day, :as_of) + 1, 0) AS INTEGER) AS history_days
FROM raw_materials m LEFT JOIN history h ON m.material_id = h.material_id
