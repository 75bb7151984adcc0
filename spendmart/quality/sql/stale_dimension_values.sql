WITH extracts AS (
    SELECT 'supplier' AS dimension, id, state_province, city, business_phone, fax_number, web_page FROM src_suppliers
    UNION ALL BY NAME SELECT 'customer' AS dimension, * EXCLUDE (company, first_name, last_name) FROM src_customers
    UNION ALL BY NAME SELECT 'employee' AS dimension, id, city, country_region FROM src_employees
),
changes AS (
    SELECT 'supplier' AS dimension, * EXCLUDE (job_title, country_region) FROM src_supplier_changes
    UNION ALL BY NAME SELECT 'customer' AS dimension, * FROM src_customer_changes
    UNION ALL BY NAME SELECT 'employee' AS dimension, * EXCLUDE (job_title) FROM src_employee_changes
),
last_changes AS (SELECT DISTINCT ON (dimension, id) * FROM changes ORDER BY changed_at DESC, change_id DESC)
SELECT dimension, id, column_name, stored_value, source_value, changed_at
FROM (
    FROM extracts UNPIVOT INCLUDE NULLS (stored_value FOR column_name IN (
        job_title, country_region, state_province, city, zip_postal_code, business_phone, fax_number, web_page
    ))
)
JOIN (
    FROM last_changes UNPIVOT INCLUDE NULLS (source_value FOR column_name IN (
        job_title, country_region, state_province, city, zip_postal_code, business_phone, fax_number, web_page
    ))
) USING (dimension, id, column_name)
WHERE stored_value IS DISTINCT FROM source_value
