WITH days AS (
    SELECT DISTINCT customer_id, order_date::date AS day
    FROM src_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, count(*) AS order_days, median(gap)::decimal(18, 1) AS median_gap_days,
    max(gap)::int AS max_gap_days,
    (max(today) - max(day))::int AS days_silent, days_silent > max_gap_days AS is_lapsed
FROM (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap, max(day) OVER () AS today FROM days)
GROUP BY customer_id
HAVING count(*) >= 2
