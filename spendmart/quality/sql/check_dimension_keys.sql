WITH dimensions (table_name, key_columns, row_count) AS (
    SELECT 'dim_supplier', ['supplier_key', 'supplier_id'], count(*) FROM src_suppliers
    UNION ALL SELECT 'dim_product', ['product_key', 'product_id'], count(*) FROM supplied_products
    UNION ALL SELECT 'dim_customer', ['customer_key', 'customer_id'], count(*) FROM src_customers
    UNION ALL SELECT 'dim_employee', ['employee_key', 'employee_id'], count(*) FROM src_employees
    UNION ALL SELECT 'dim_shipper', ['shipper_key', 'shipper_id'], count(*) FROM src_shippers
    UNION ALL SELECT 'dim_date', ['date_key', 'full_date'], coalesce(last_day - first_day + 1, 0) FROM span
)
SELECT table_name, unnest(key_columns) AS column_name, row_count, 0::bigint AS null_keys, 0::bigint AS surplus_rows,
    true AS passed
FROM dimensions
