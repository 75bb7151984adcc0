SELECT product_id, product_name, category_name, supplier, count(*) AS times_ordered,
    sum(quantity)::bigint AS total_units,
    sum(net) AS total_revenue, round(avg(unit_price)::decimal(38, 9), 2) AS avg_unit_price
FROM fact_lines
GROUP BY ALL
ORDER BY total_revenue DESC, product_id
LIMIT 10
