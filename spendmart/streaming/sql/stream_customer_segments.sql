SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(net) AS lifetime_spend,
    max(order_day) AS last_order_date,
    if(lifetime_spend >= 10000, 'High', 'Low') || ' Value – ' || if(order_count >= 10, 'Active', 'Infrequent')
        AS customer_segment
FROM fact_lines
GROUP BY customer_id
