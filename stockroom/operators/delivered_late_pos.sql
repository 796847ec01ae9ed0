-- POs delivered after their promised date.
SELECT po_id, material_id, supplier_id, status, expected_date, actual_delivery,
       date_diff('day', expected_date, actual_delivery) AS delay_days
FROM purchase_orders
WHERE actual_delivery > expected_date
