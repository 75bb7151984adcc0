WITH orphans (table_name, column_name, missing_id, id, received_at) AS (
    SELECT 'src_order_details', 'order_id', order_id, id, received_at
    FROM src_order_details WHERE order_id NOT IN (SELECT id FROM src_orders)
    UNION ALL SELECT 'src_order_details', 'product_id', product_id, id, received_at
    FROM src_order_details WHERE product_id NOT IN (SELECT id FROM src_products)
    UNION ALL SELECT 'src_orders', 'customer_id', customer_id, id, received_at
    FROM src_orders WHERE customer_id NOT IN (SELECT id FROM src_customers)
    UNION ALL SELECT 'src_orders', 'employee_id', employee_id, id, received_at
    FROM src_orders WHERE employee_id NOT IN (SELECT id FROM src_employees)
    UNION ALL SELECT 'src_orders', 'shipper_id', shipper_id, id, received_at
    FROM src_orders WHERE shipper_id NOT IN (SELECT id FROM src_shippers)
)
SELECT table_name, column_name, missing_id, count(*) AS referencing_rows, min(id) AS first_row_id,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
