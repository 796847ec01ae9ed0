-- Share of stock value held per supplier, largest first.
WITH per_supplier AS (
    SELECT supplier_id, count(*) AS material_count,
           sum(CAST(current_stock AS DECIMAL(18,4)) * CAST(unit_cost AS DECIMAL(18,4))) AS value
    FROM raw_materials
    GROUP BY supplier_id
)
SELECT p.supplier_id, s.name AS supplier_name, p.material_count,
       CAST(round(p.value, 2) AS DOUBLE) AS stock_value_inr,
       CAST(p.value AS DOUBLE) / CAST(sum(p.value) OVER () AS DOUBLE) AS value_share
FROM per_supplier p LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
ORDER BY p.value DESC NULLS LAST, p.supplier_id ASC NULLS FIRST
