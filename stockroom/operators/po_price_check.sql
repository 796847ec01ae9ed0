WITH price AS (  -- one price per supplier, material and first day, with its last day
  SELECT *, lead(valid_from, 1, DATE '9999-01-01') OVER (PARTITION BY material_id, supplier_id ORDER BY valid_from) AS until
  FROM (SELECT material_id, supplier_id, valid_from, arg_max({'p': unit_price}, price_id).p AS unit_price
        FROM price_history GROUP BY ALL)),
offer AS (
  SELECT po.po_id, po.qty_ordered, po.supplier_id AS own, p.supplier_id, p.unit_price
  FROM purchase_orders po JOIN price p ON p.material_id = po.material_id
    AND po.order_date >= p.valid_from AND po.order_date < p.until
  WHERE p.unit_price IS NOT NULL AND po.qty_ordered IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY unit_price, supplier_id IS DISTINCT FROM own, supplier_id) AS place
  FROM offer)
SELECT o.po_id, o.unit_price AS order_price,
  round(o.qty_ordered::DECIMAL(18,4) * o.unit_price::DECIMAL(18,4), 2)::DOUBLE AS order_value_inr,
  b.supplier_id AS best_supplier_id, b.unit_price AS best_price,
  round(o.qty_ordered::DECIMAL(18,4) * (o.unit_price::DECIMAL(17,4) - b.unit_price::DECIMAL(17,4)), 2)::DOUBLE AS saving_inr
FROM offer o JOIN ranked b ON b.po_id = o.po_id AND b.place = 1
WHERE o.supplier_id = o.own
