-- Material count, stock value and on-hand low count per warehouse.
SELECT warehouse,
       count(*) AS material_count,
       CAST(round(sum(CAST(current_stock AS DECIMAL(18,4)) * CAST(unit_cost AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_value_inr,
       count(*) FILTER (WHERE current_stock <= reorder_level) AS low_stock_count
FROM raw_materials
GROUP BY warehouse
ORDER BY total_value_inr DESC NULLS LAST, warehouse ASC NULLS FIRST
