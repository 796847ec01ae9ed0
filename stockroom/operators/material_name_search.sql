-- Materials whose name contains the term, ignoring case.
SELECT material_id, name, category, current_stock, unit, warehouse
FROM raw_materials
WHERE contains(lower(name), lower(:term))
