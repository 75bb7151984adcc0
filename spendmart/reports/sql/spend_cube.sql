SELECT grouping(category_name, supplier_country, year)::int AS rolled_up, category_name, supplier_country, year,
    sum(net) AS net_spend, count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM fact_lines
GROUP BY CUBE (category_name, supplier_country, year)
HAVING count(*) > 0
