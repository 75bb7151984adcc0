WITH order_values AS (SELECT order_id AS id, sum(net) AS net FROM priced_details GROUP BY order_id),
orders AS (
    SELECT order_date::date AS placed, coalesce(shipped_date::date, DATE '9999-12-31') AS closed, required_date, net
    FROM src_orders LEFT JOIN order_values USING (id)
    WHERE order_date IS NOT NULL
),
days AS (SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY))::date AS full_date FROM orders)
SELECT full_date, (SELECT count(*) FROM orders WHERE placed = full_date) AS orders_placed, count(placed) AS open_orders,
    count(*) FILTER (required_date < full_date) AS overdue_orders, coalesce(sum(net), 0) AS open_net
FROM days LEFT JOIN orders ON placed <= full_date AND closed > full_date
GROUP BY full_date
