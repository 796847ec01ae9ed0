-- Exponentially smoothed daily use over the last year (alpha 0.3), by the recursion.
WITH RECURSIVE daily AS (
    SELECT material_id, log_date, coalesce(sum(qty_consumed), 0) AS x
    FROM consumption_log
    WHERE log_date BETWEEN CAST(:as_of - INTERVAL 364 DAY AS DATE) AND :as_of
    GROUP BY material_id, log_date
),
firsts AS (SELECT material_id, min(log_date) AS first_day FROM daily GROUP BY material_id),
series AS (
    SELECT f.material_id, CAST(d.day AS DATE) AS day, coalesce(x.x, 0) AS x,
           row_number() OVER (PARTITION BY f.material_id ORDER BY d.day) AS t
    FROM firsts f
    CROSS JOIN LATERAL (SELECT unnest(generate_series(f.first_day, :as_of, INTERVAL 1 DAY)) AS day) d
    LEFT JOIN daily x ON x.material_id = f.material_id AND x.log_date = CAST(d.day AS DATE)
),
smooth AS (
    SELECT material_id, t, x AS level FROM series WHERE t = 1
    UNION ALL
    SELECT s.material_id, s.t, 0.3 * s.x + 0.7 * p.level
    FROM smooth p JOIN series s ON s.material_id = p.material_id AND s.t = p.t + 1
)
SELECT material_id, arg_max(level, t) AS smoothed_daily_use, CAST(max(t) AS INTEGER) AS series_days
FROM smooth
GROUP BY material_id
