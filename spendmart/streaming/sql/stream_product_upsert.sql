WITH applied AS (
    SELECT p.*, s.id AS supplier_id
    FROM (FROM src_product_changes UNION ALL BY NAME FROM src_products) p
    JOIN src_suppliers s ON s.id::varchar = regexp_extract(p.supplier_ids, '^[^;,]*')
)
SELECT id AS product_id, earliest.product_name, earliest.category AS category_name, earliest.reorder_level,
    earliest.supplier_id, latest.list_price AS unit_price, latest.discontinued, latest.change_id AS last_change_id
FROM (SELECT DISTINCT ON (id) * FROM applied ORDER BY changed_at NULLS FIRST, change_id) earliest
JOIN (SELECT DISTINCT ON (id) * FROM applied ORDER BY changed_at DESC NULLS LAST, change_id DESC) latest USING (id)
