WITH year_ends AS (
    SELECT customer_id, unnest(generate_series(min(year), (SELECT max(year) FROM fact_lines)))::int AS year
    FROM fact_lines
    GROUP BY customer_id
),
segments AS (
    SELECT y.customer_id, y.year, coalesce(sum(net) FILTER (f.year = y.year), 0) AS net_in_year,
        if(sum(net) >= 10000, 'High', 'Low') || ' Value – '
            || if(count(DISTINCT order_id) >= 10, 'Active', 'Infrequent') AS to_segment
    FROM year_ends y JOIN fact_lines f ON f.customer_id = y.customer_id AND f.year <= y.year
    GROUP BY y.customer_id, y.year
)
SELECT year, from_segment, to_segment, count(*) AS customer_count, sum(net_in_year) AS net_spend
FROM (SELECT *, lag(to_segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY year) AS from_segment FROM segments)
GROUP BY ALL
