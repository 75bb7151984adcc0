WITH entries AS (
    SELECT id AS product_id, unnest(parts) AS entry, generate_subscripts(parts, 1) AS place
    FROM (SELECT id, regexp_split_to_array(supplier_ids, '[;,]') AS parts FROM src_products)
)
SELECT product_id, entry, min(place)::int AS position, s.id AS supplier_id, s.company AS supplier,
    min(place) = 1 AS is_first
FROM entries LEFT JOIN src_suppliers s ON s.id::varchar = entry
WHERE entry != ''
GROUP BY product_id, entry, s.id, s.company
