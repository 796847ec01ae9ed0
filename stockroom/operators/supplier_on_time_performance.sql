-- On-time deliveries and mean signed delay per PO supplier.
SELECT x.supplier_id, s.name AS supplier_name, x.delivered_count, x.on_time_count,
       x.on_time_count / x.delivered_count AS on_time_rate, x.avg_delay_days
FROM (
    SELECT supplier_id, count(*) AS delivered_count,
           count(*) FILTER (WHERE actual_delivery <= expected_date) AS on_time_count,
           avg(date_diff('day', expected_date, actual_delivery)) AS avg_delay_days
    FROM purchase_orders
    WHERE supplier_id IS NOT NULL AND expected_date IS NOT NULL AND actual_delivery IS NOT NULL
    GROUP BY supplier_id
) x LEFT JOIN suppliers s ON x.supplier_id = s.supplier_id
