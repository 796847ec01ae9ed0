-- Materials stocked above storage capacity.
SELECT material_id, name, warehouse, current_stock, max_stock,
       CAST(CAST(current_stock AS DECIMAL(18,4)) - CAST(max_stock AS DECIMAL(18,4)) AS DOUBLE) AS excess_qty,
       CAST(round((CAST(current_stock AS DECIMAL(18,4)) - CAST(max_stock AS DECIMAL(18,4))) * CAST(unit_cost AS DECIMAL(18,4)), 2) AS DOUBLE) AS excess_value_inr
FROM raw_materials
WHERE current_stock > max_stock
