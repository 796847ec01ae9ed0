-- Supplier directory by city, then name.
SELECT supplier_id, name AS supplier_name, city, rating, avg_lead_days, is_active
FROM suppliers
ORDER BY city ASC NULLS FIRST, name ASC NULLS FIRST, supplier_id
