WITH purchases AS (
    SELECT supplier_id, customer_id, date_trunc('month', order_day) AS month, sum(net) AS net
    FROM fact_lines GROUP BY ALL
),
months AS (
    SELECT supplier_id,
        unnest(generate_series(min(month), (SELECT max(month) FROM purchases), INTERVAL 1 MONTH))::date AS month_start
    FROM purchases
    GROUP BY supplier_id
)
SELECT m.supplier_id, month_start, coalesce(sum(net) FILTER (month = month_start), 0) AS net_spend,
    coalesce(sum(net), 0) AS trailing_net_spend, count(DISTINCT customer_id) AS trailing_customers
FROM months m
LEFT JOIN purchases p ON p.supplier_id = m.supplier_id AND month BETWEEN month_start - INTERVAL 11 MONTH AND month_start
GROUP BY m.supplier_id, month_start
