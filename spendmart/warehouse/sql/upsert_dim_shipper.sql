WITH loads AS (
    SELECT *, TIMESTAMP '2025-01-01' AS loaded_at FROM src_shippers
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-02-01' AS loaded_at FROM src_shipper_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id AS shipper_id, row_number() OVER (ORDER BY earliest.loaded_at, id) AS shipper_key,
    latest.company AS company_name, earliest.business_phone AS phone, earliest.loaded_at AS created_at,
    latest.loaded_at AS updated_at
FROM (SELECT DISTINCT ON (id) * FROM loads ORDER BY loaded_at) earliest
JOIN (SELECT DISTINCT ON (id) * FROM loads ORDER BY loaded_at DESC) latest USING (id)
