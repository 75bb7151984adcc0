WITH ranked AS (
    SELECT category_name, year,
        row_number() OVER (PARTITION BY category_name, year ORDER BY sum(net) DESC, supplier_id) AS spend_rank,
        supplier_id, supplier, sum(net) AS net_spend
    FROM fact_lines
    GROUP BY category_name, year, supplier_id, supplier
)
SELECT r.*, p.spend_rank AS prior_year_rank
FROM ranked r
LEFT JOIN ranked p
    ON p.category_name IS NOT DISTINCT FROM r.category_name AND p.year = r.year - 1 AND p.supplier_id = r.supplier_id
WHERE r.spend_rank <= 3
