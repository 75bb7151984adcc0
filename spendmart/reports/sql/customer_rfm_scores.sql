WITH customers AS (
    SELECT customer_id, ((SELECT last_day FROM span) - max(order_day))::int AS recency_days,
        count(DISTINCT order_id) AS order_count, sum(net) AS lifetime_spend
    FROM fact_lines
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::int AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::int AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY lifetime_spend) - 1) // count(*) OVER ())::int AS m_score,
    concat(r_score, f_score, m_score) AS rfm
FROM customers
