-- One row per supplier: rating, materials, open POs, punctuality.
SELECT s.supplier_id, s.name AS supplier_name, s.rating, s.is_active,
       (SELECT count(*) FROM raw_materials m WHERE m.supplier_id = s.supplier_id) AS material_count,
       (SELECT count(*) FROM purchase_orders p WHERE p.supplier_id = s.supplier_id AND p.status IN ('Pending', 'In Transit', 'Delayed')) AS open_po_count,
       (SELECT CAST(count(*) FILTER (WHERE actual_delivery <= expected_date) AS DOUBLE) / nullif(count(*), 0)
          FROM purchase_orders p
         WHERE p.supplier_id = s.supplier_id AND expected_date IS NOT NULL AND actual_delivery IS NOT NULL) AS on_time_rate
FROM suppliers s
