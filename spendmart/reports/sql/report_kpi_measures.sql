WITH lines AS (
    SELECT *, month(order_day)::int AS month_num, line_id = min(line_id) OVER (PARTITION BY order_id) AS is_first_line
    FROM fact_lines
)
SELECT CASE grouping(year, month_num) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END AS level, year, month_num,
    sum(gross) AS gross_spend, sum(net) AS net_spend, sum(quantity)::bigint AS units,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT supplier_id) AS supplier_count,
    round((net_spend / order_count)::decimal(38, 9), 2) AS avg_order_value,
    coalesce(sum(shipping_fee) FILTER (is_first_line), 0) AS freight
FROM lines
GROUP BY ROLLUP (year, month_num)
HAVING count(*) > 0
