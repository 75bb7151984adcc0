WITH records AS (
    SELECT 'src_suppliers' AS table_name, *, first_name || ' ' || last_name AS name FROM src_suppliers
    UNION ALL BY NAME SELECT 'src_customers' AS table_name, *, first_name || ' ' || last_name AS name FROM src_customers
    UNION ALL BY NAME SELECT 'src_employees' AS table_name, *, first_name || ' ' || last_name AS name FROM src_employees
    UNION ALL BY NAME SELECT 'src_shippers' AS table_name, * FROM src_shippers
    UNION ALL BY NAME SELECT 'src_products' AS table_name, * FROM src_products
),
texts AS (
    FROM records UNPIVOT (content FOR column_name IN (
        company, product_name, name, web_page, job_title, country_region, state_province, city, category,
        quantity_per_unit, business_phone, fax_number, zip_postal_code
    ))
)
SELECT table_name, id, column_name, length(content)::decimal(18, 4) AS measured
FROM texts
WHERE length(content) > CASE
    WHEN column_name = 'web_page' THEN 255
    WHEN column_name IN ('company', 'product_name', 'name') AND table_name != 'src_shippers' THEN 100
    WHEN column_name IN ('business_phone', 'fax_number') THEN 30
    WHEN column_name = 'zip_postal_code' THEN 20
    ELSE 50
END
UNION ALL SELECT 'src_products', id, 'discontinued', discontinued FROM src_products WHERE discontinued NOT IN (0, 1)
UNION ALL SELECT 'src_order_details', id, 'discount', discount FROM src_order_details WHERE discount NOT BETWEEN 0 AND 1
UNION ALL
SELECT 'src_order_details', id, 'quantity', quantity FROM src_order_details WHERE quantity NOT BETWEEN -32768 AND 32767
