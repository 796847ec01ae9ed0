-- Stock value and counts by warehouse and category, with subtotals and a grand total.
SELECT warehouse, category,
       CAST(CASE GROUPING(warehouse, category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS grouping_level,
       count(*) AS material_count,
       CAST(round(sum(CAST(current_stock AS DECIMAL(18,4)) * CAST(unit_cost AS DECIMAL(18,4))), 2) AS DOUBLE) AS stock_value_inr
FROM raw_materials
GROUP BY ROLLUP (warehouse, category)
