WITH loads AS (
    SELECT *, TIMESTAMP '2025-01-01' AS loaded_at FROM src_suppliers
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-02-01' AS loaded_at FROM src_supplier_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id AS supplier_id, row_number() OVER (ORDER BY earliest.loaded_at, id) AS supplier_key,
    latest.company AS company_name, latest.first_name || ' ' || latest.last_name AS contact_name,
    latest.job_title AS contact_title, latest.country_region AS country, earliest.state_province AS region,
    earliest.city, earliest.business_phone AS phone, earliest.fax_number AS fax, earliest.web_page AS home_page,
    earliest.loaded_at AS created_at, latest.loaded_at AS updated_at
FROM (SELECT DISTINCT ON (id) * FROM loads ORDER BY loaded_at) earliest
JOIN (SELECT DISTINCT ON (id) * FROM loads ORDER BY loaded_at DESC) latest USING (id)
