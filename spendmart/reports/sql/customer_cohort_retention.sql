WITH lines AS (
    SELECT customer_id, net,
        date_trunc('quarter', min(order_day) OVER (PARTITION BY customer_id))::date AS cohort_start,
        date_diff('quarter', cohort_start, order_day) AS quarters_since
    FROM fact_lines
),
grid AS (
    SELECT cohort_start, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, date_diff('quarter', cohort_start, (SELECT max(order_day) FROM fact_lines))))
            AS quarters_since
    FROM lines
    GROUP BY cohort_start
)
SELECT cohort_start, quarters_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
    coalesce(sum(net), 0) AS net_spend,
    round((100 * active_customers / cohort_size)::decimal(38, 9), 2) AS retention_pct
FROM grid LEFT JOIN lines USING (cohort_start, quarters_since)
GROUP BY cohort_start, quarters_since, cohort_size
