WITH checks (table_name, column_name, figures) AS (
    SELECT 'src_suppliers', 'company', [count(*), count(company), min(id) FILTER (company IS NULL)] FROM src_suppliers
    UNION ALL SELECT 'src_products', 'product_name',
        [count(*), count(product_name), min(id) FILTER (product_name IS NULL)] FROM src_products
    UNION ALL SELECT 'src_customers', 'company',
        [count(*), count(company), min(id) FILTER (company IS NULL)] FROM src_customers
    UNION ALL SELECT 'src_employees', 'first_name',
        [count(*), count(first_name), min(id) FILTER (first_name IS NULL)] FROM src_employees
    UNION ALL SELECT 'src_employees', 'last_name',
        [count(*), count(last_name), min(id) FILTER (last_name IS NULL)] FROM src_employees
    UNION ALL SELECT 'src_shippers', 'company',
        [count(*), count(company), min(id) FILTER (company IS NULL)] FROM src_shippers
    UNION ALL SELECT 'src_orders', 'customer_id',
        [count(*), count(customer_id), min(id) FILTER (customer_id IS NULL)] FROM src_orders
    UNION ALL SELECT 'src_orders', 'employee_id',
        [count(*), count(employee_id), min(id) FILTER (employee_id IS NULL)] FROM src_orders
    UNION ALL SELECT 'src_orders', 'shipper_id',
        [count(*), count(shipper_id), min(id) FILTER (shipper_id IS NULL)] FROM src_orders
    UNION ALL SELECT 'src_orders', 'order_date',
        [count(*), count(order_date), min(id) FILTER (order_date IS NULL)] FROM src_orders
    UNION ALL SELECT 'src_order_details', 'order_id',
        [count(*), count(order_id), min(id) FILTER (order_id IS NULL)] FROM src_order_details
    UNION ALL SELECT 'src_order_details', 'product_id',
        [count(*), count(product_id), min(id) FILTER (product_id IS NULL)] FROM src_order_details
    UNION ALL SELECT 'src_order_details', 'unit_price',
        [count(*), count(unit_price), min(id) FILTER (unit_price IS NULL)] FROM src_order_details
    UNION ALL SELECT 'src_order_details', 'quantity',
        [count(*), count(quantity), min(id) FILTER (quantity IS NULL)] FROM src_order_details
    UNION ALL SELECT 'src_order_details', 'discount',
        [count(*), count(discount), min(id) FILTER (discount IS NULL)] FROM src_order_details
)
SELECT table_name, column_name, figures[1] AS rows_checked, figures[1] - figures[2] AS null_rows,
    figures[3] AS first_null_id, null_rows = 0 AS passed
FROM checks
