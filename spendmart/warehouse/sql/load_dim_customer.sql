SELECT id AS customer_id, row_number() OVER (ORDER BY id) AS customer_key, company AS company_name,
    first_name || ' ' || last_name AS contact_name, job_title AS contact_title, country_region AS country,
    state_province AS region, city, zip_postal_code AS postal_code, business_phone AS phone, fax_number AS fax
FROM src_customers
