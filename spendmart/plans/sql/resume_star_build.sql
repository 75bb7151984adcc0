SELECT year, count(*) AS line_count, count(*) AS distinct_lines, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count, count(DISTINCT product_id) AS product_count, sum(net) AS net_amount,
    0::bigint AS orphan_lines
FROM fact_lines
GROUP BY year
