WITH RECURSIVE records AS (
    SELECT id, regexp_replace(business_phone, '[^0-9]', '', 'g') AS phone, regexp_replace(
        translate(company, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^a-z0-9[:^ascii:]]', '', 'g'
    ) AS name
    FROM src_suppliers
),
links AS (
    SELECT a.id AS a, b.id AS b FROM records a JOIN records b USING (name) WHERE name != ''
    UNION
    SELECT a.id, b.id FROM records a JOIN records b USING (phone) WHERE length(phone) >= 7
),
reached (supplier_id, origin) AS (
    SELECT id, id FROM src_suppliers
    UNION
    SELECT b, origin FROM reached JOIN links ON a = supplier_id WHERE origin < b
),
members AS (SELECT supplier_id, min(origin) AS group_id FROM reached GROUP BY supplier_id),
spend AS (SELECT supplier_id, sum(net) AS net FROM fact_lines GROUP BY supplier_id)
SELECT supplier_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, coalesce(net, 0) AS net_spend,
    coalesce(sum(net) OVER (PARTITION BY group_id), 0) AS group_net_spend
FROM members LEFT JOIN spend USING (supplier_id)
