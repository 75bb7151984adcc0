SELECT CASE grouping(category_name, product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'total' END AS level,
    category_name, product_id, product_name, count(*) AS line_count,
    count(*) FILTER (discount != 0) AS discounted_lines,
    sum(gross) AS gross_amount, sum(net) AS net_amount, gross_amount - net_amount AS leakage,
    round((100 * leakage / nullif(gross_amount, 0))::decimal(38, 9), 2) AS leakage_pct
FROM fact_lines
GROUP BY GROUPING SETS ((category_name, product_id, product_name), (category_name), ())
HAVING count(*) > 0
