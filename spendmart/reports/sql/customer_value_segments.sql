SELECT customer_id, c.company AS customer, c.country_region AS country, count(DISTINCT order_id) AS order_count,
    sum(net) AS lifetime_spend, round((lifetime_spend / order_count)::decimal(38, 8), 2) AS avg_order_value,
    max(order_day) AS last_order_date, ((SELECT last_day FROM span) - max(order_day))::int AS days_since_last_order,
    if(lifetime_spend >= 10000, 'High', 'Low') || ' Value – ' || if(order_count >= 10, 'Active', 'Infrequent')
        AS customer_segment
FROM fact_lines JOIN src_customers c ON c.id = customer_id
GROUP BY customer_id, c.company, c.country_region
ORDER BY lifetime_spend DESC, customer_id
