WITH ranked AS (
    SELECT product_id, category_name, sum(net) AS net_spend, row_number() OVER ranking AS rank_in_category,
        sum(sum(net)) OVER ranking AS so_far, sum(sum(net)) OVER (PARTITION BY category_name) AS overall
    FROM fact_lines
    GROUP BY product_id, category_name
    HAVING sum(net) > 0
    WINDOW ranking AS (PARTITION BY category_name ORDER BY sum(net) DESC, product_id)
)
SELECT * EXCLUDE (so_far, overall), round((100 * so_far / overall)::decimal(38, 9), 2) AS cumulative_pct,
    CASE WHEN so_far - net_spend < 0.8 * overall THEN 'A' WHEN so_far - net_spend < 0.95 * overall THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
