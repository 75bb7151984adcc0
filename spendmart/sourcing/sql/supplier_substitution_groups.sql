WITH RECURSIVE links AS (
    SELECT DISTINCT a.supplier_id AS a, b.supplier_id AS b
    FROM listed_suppliers a JOIN listed_suppliers b USING (product_id)
),
reached (supplier_id, origin) AS (
    SELECT id, id FROM src_suppliers WHERE id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = supplier_id WHERE origin < b
),
members AS (SELECT supplier_id, min(origin) AS group_id FROM reached GROUP BY supplier_id),
sizes AS (
    SELECT group_id, count(DISTINCT supplier_id) AS group_size, count(DISTINCT product_id) AS group_products
    FROM members LEFT JOIN listed_suppliers USING (supplier_id)
    GROUP BY group_id
)
SELECT supplier_id, group_id, group_size, group_products FROM members JOIN sizes USING (group_id)
