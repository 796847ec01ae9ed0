-- Open POs with names and signed days until delivery, earliest first.
SELECT p.po_id, m.name AS material_name, s.name AS supplier_name, p.qty_ordered, m.unit,
       p.order_date, p.expected_date, p.status,
       date_diff('day', :as_of, p.expected_date) AS days_until_delivery
FROM purchase_orders p
JOIN raw_materials m ON p.material_id = m.material_id
JOIN suppliers s ON p.supplier_id = s.supplier_id
WHERE p.status IN ('Pending', 'In Transit', 'Delayed')
ORDER BY p.expected_date ASC NULLS FIRST, p.po_id
