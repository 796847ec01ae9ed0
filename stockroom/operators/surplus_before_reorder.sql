-- Surplus of the same item in other warehouses, for every material that is low.
WITH open_qty AS (
    SELECT material_id,
           sum(CAST(qty_ordered AS DECIMAL(18,4)) - coalesce(CAST(qty_received AS DECIMAL(18,4)), 0)) AS qty
    FROM purchase_orders WHERE status IN ('Pending', 'In Transit', 'Delayed') GROUP BY material_id
),
items AS (
    SELECT row_number() OVER () AS row_id, m.material_id,
           regexp_replace(trim(lower(m.name)), ' +', ' ', 'g') AS item,
           regexp_replace(trim(lower(m.unit)), ' +', ' ', 'g') AS unit,
           regexp_replace(trim(lower(m.warehouse)), ' +', ' ', 'g') AS warehouse,
           CAST(m.current_stock AS DECIMAL(18,4)) AS stock, CAST(m.reorder_level AS DECIMAL(18,4)) AS reorder_at,
           CAST(m.current_stock AS DECIMAL(18,4)) + coalesce(o.qty, 0) AS available
    FROM raw_materials m LEFT JOIN open_qty o ON o.material_id = m.material_id
    WHERE m.unit IS NOT NULL AND m.warehouse IS NOT NULL
      AND m.current_stock IS NOT NULL AND m.reorder_level IS NOT NULL
),
low AS (SELECT *, reorder_at - available AS shortage FROM items WHERE available <= reorder_at),
offers AS (
    SELECT l.row_id, d.warehouse, count(*) AS donors, sum(d.stock - d.reorder_at) AS qty
    FROM low l JOIN items d
      ON d.item = l.item AND d.unit = l.unit AND d.warehouse <> l.warehouse
    WHERE d.available > d.reorder_at AND d.stock > d.reorder_at
    GROUP BY l.row_id, d.warehouse
)
SELECT l.material_id, CAST(l.shortage AS DOUBLE) AS shortage_qty, CAST(sum(o.donors) AS BIGINT) AS donor_count,
       CAST(sum(o.qty) AS DOUBLE) AS surplus_qty,
       first(o.warehouse ORDER BY o.qty DESC, o.warehouse) AS best_warehouse,
       sum(o.qty) >= l.shortage AS covers_shortage
FROM low l JOIN offers o ON o.row_id = l.row_id
GROUP BY l.row_id, l.material_id, l.shortage
