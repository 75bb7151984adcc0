SELECT p.id AS product_id, p.supplier, p.product_name, p.category AS category_name, p.reorder_level,
    count(line_id) AS times_ordered, sum(quantity)::bigint AS total_units_ordered
FROM supplied_products p LEFT JOIN fact_lines f ON f.product_id = p.id
WHERE p.discontinued = 0
GROUP BY ALL
ORDER BY total_units_ordered DESC NULLS LAST, p.id
