WITH key_values (grain, lines) AS (
    SELECT 'order_line_key', 1 FROM fact_lines
    UNION ALL SELECT 'source_line', count(*) FROM fact_lines GROUP BY line_id
    UNION ALL SELECT 'order', count(*) FROM fact_lines GROUP BY order_id
    UNION ALL SELECT 'order_product', count(*) FROM fact_lines GROUP BY order_id, product_id
    UNION ALL
    SELECT 'order_product_terms', count(*) FROM fact_lines GROUP BY order_id, product_id, unit_price, quantity, discount
),
grains (grain) AS (VALUES ('order_line_key'), ('source_line'), ('order'), ('order_product'), ('order_product_terms'))
SELECT grain, coalesce(sum(lines), 0)::bigint AS row_count, count(lines) AS distinct_keys,
    count(*) FILTER (lines > 1) AS repeated_keys, row_count - distinct_keys AS surplus_rows,
    coalesce(max(lines), 0) AS max_rows_per_key, repeated_keys = 0 AS holds
FROM grains LEFT JOIN key_values USING (grain)
GROUP BY grain
