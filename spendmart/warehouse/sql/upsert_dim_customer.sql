WITH loads AS (
    SELECT *, TIMESTAMP '2025-01-01' AS loaded_at FROM src_customers
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-02-01' AS loaded_at FROM src_customer_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id AS customer_id, row_number() OVER (ORDER BY earliest.loaded_at, id) AS customer_key,
    latest.company AS company_name, latest.first_name || ' ' || latest.last_name AS contact_name,
    earliest.job_title AS contact_title, earliest.country_region AS country, earliest.state_province AS region,
    earliest.city, earliest.zip_postal_code AS postal_code, earliest.business_phone AS phone,
    earliest.fax_number AS fax, earliest.loaded_at AS created_at, latest.loaded_at AS updated_at
FROM (SELECT DISTINCT ON (id) * FROM loads ORDER BY loaded_at) earliest
JOIN (SELECT DISTINCT ON (id) * FROM loads ORDER BY loaded_at DESC) latest USING (id)
