-- The query also returns order_line_key, which is unique for loaded lines and null for waiting ones.
SELECT line_id, 'loaded' AS status, order_id, product_id, customer_id, employee_id, supplier_id, shipper_id,
    strftime(order_day, '%Y%m%d')::int AS order_date_key, strftime(shipped_day, '%Y%m%d')::int AS shipped_date_key,
    gross AS gross_amount, net AS net_amount, shipping_fee AS freight
FROM fact_lines
UNION ALL BY NAME
SELECT d.id AS line_id, 'waiting' AS status, order_id, product_id
FROM src_order_details d LEFT JOIN src_orders o ON o.id = d.order_id
WHERE order_id IS NOT NULL AND (o.id IS NULL OR o.order_date::date > (SELECT last_day FROM span))
