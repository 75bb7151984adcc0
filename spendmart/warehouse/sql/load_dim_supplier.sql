SELECT id AS supplier_id, row_number() OVER (ORDER BY id) AS supplier_key, company AS company_name,
    first_name || ' ' || last_name AS contact_name, job_title AS contact_title, country_region AS country,
    state_province AS region, city, business_phone AS phone, fax_number AS fax, web_page AS home_page
FROM src_suppliers
