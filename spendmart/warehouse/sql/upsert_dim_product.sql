WITH offered AS (
    SELECT *, TIMESTAMP '2025-01-01' AS loaded_at FROM src_products
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-02-01' AS loaded_at FROM src_product_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
),
loads AS (
    SELECT p.*, s.id AS supplier_id
    FROM offered p JOIN src_suppliers s ON s.id::varchar = regexp_extract(p.supplier_ids, '^[^;,]*')
)
SELECT id AS product_id, row_number() OVER (ORDER BY earliest.loaded_at, id) AS product_key, earliest.product_name,
    earliest.category AS category_name, earliest.quantity_per_unit, latest.list_price AS unit_price,
    earliest.reorder_level, latest.discontinued, earliest.supplier_id, earliest.loaded_at AS created_at,
    latest.loaded_at AS updated_at
FROM (SELECT DISTINCT ON (id) * FROM loads ORDER BY loaded_at) earliest
JOIN (SELECT DISTINCT ON (id) * FROM loads ORDER BY loaded_at DESC) latest USING (id)
