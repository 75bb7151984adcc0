SELECT s.id AS supplier_id, s.company AS supplier,
    (SELECT count(*) FROM supplied_products p WHERE p.supplier_id = s.id AND discontinued = 0) AS active_products,
    coalesce(sum(net), 0) AS net_spend, rank() OVER (ORDER BY coalesce(sum(net), 0) DESC) AS spend_rank,
    count(DISTINCT customer_id) AS customer_count, max(order_day) AS last_order_date,
    round(avg(100 * (shipped_day > required_date)::int)::decimal(38, 9), 2) AS late_pct,
    round((100 * sum(gross - net) / nullif(sum(gross), 0))::decimal(38, 9), 2) AS leakage_pct
FROM src_suppliers s LEFT JOIN fact_lines f ON f.supplier_id = s.id
GROUP BY s.id, s.company
