WITH days AS (
    SELECT strftime(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)), '%Y%m%d')::bigint AS id FROM span
),
totals (table_name, row_count, min_id, max_id, net_total) AS (
    SELECT 'fact_order_lines', count(*), min(line_id), max(line_id), coalesce(sum(net), 0) FROM fact_lines
    UNION ALL SELECT 'dim_supplier', count(*), min(id), max(id), NULL FROM src_suppliers
    UNION ALL SELECT 'dim_product', count(*), min(id), max(id), NULL FROM supplied_products
    UNION ALL SELECT 'dim_customer', count(*), min(id), max(id), NULL FROM src_customers
    UNION ALL SELECT 'dim_employee', count(*), min(id), max(id), NULL FROM src_employees
    UNION ALL SELECT 'dim_shipper', count(*), min(id), max(id), NULL FROM src_shippers
    UNION ALL SELECT 'dim_date', count(*), min(id), max(id), NULL FROM days
)
SELECT table_name, row_count, row_count AS distinct_keys, min_id, max_id, net_total FROM totals
