WITH suppliers AS (SELECT id FROM src_suppliers UNION SELECT id FROM src_supplier_changes),
customers AS (SELECT id FROM src_customers UNION SELECT id FROM src_customer_changes),
employees AS (SELECT id FROM src_employees UNION SELECT id FROM src_employee_changes),
shippers AS (SELECT id FROM src_shippers UNION SELECT id FROM src_shipper_changes),
products AS (
    SELECT id FROM supplied_products
    UNION
    SELECT p.id
    FROM (SELECT DISTINCT ON (id) * FROM product_images ORDER BY changed_at DESC NULLS LAST) p
    JOIN suppliers s ON s.id::varchar = regexp_extract(p.supplier_ids, '^[^;,]*')
),
days AS (
    SELECT DISTINCT strftime(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)), '%Y%m%d')::bigint AS id
    FROM (FROM span UNION ALL FROM current_span)
),
lines AS (
    SELECT d.id, d.net
    FROM priced_details d JOIN current_orders o ON o.id = d.order_id
    WHERE d.is_storable AND strftime(o.order_date, '%Y%m%d')::bigint IN (FROM days)
        AND d.product_id IN (FROM products) AND o.customer_id IN (FROM customers) AND o.employee_id IN (FROM employees)
),
totals (table_name, row_count, min_id, max_id, net_total) AS (
    SELECT 'fact_order_lines', count(*), min(id), max(id), coalesce(sum(net), 0) FROM lines
    UNION ALL SELECT 'dim_supplier', count(*), min(id), max(id), NULL FROM suppliers
    UNION ALL SELECT 'dim_product', count(*), min(id), max(id), NULL FROM products
    UNION ALL SELECT 'dim_customer', count(*), min(id), max(id), NULL FROM customers
    UNION ALL SELECT 'dim_employee', count(*), min(id), max(id), NULL FROM employees
    UNION ALL SELECT 'dim_shipper', count(*), min(id), max(id), NULL FROM shippers
    UNION ALL SELECT 'dim_date', count(*), min(id), max(id), NULL FROM days
)
SELECT table_name, row_count, row_count AS distinct_keys, min_id, max_id, net_total FROM totals
