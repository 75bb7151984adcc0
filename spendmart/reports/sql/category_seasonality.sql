WITH months AS (
    SELECT m.category_name, month_num, coalesce(sum(net), 0) AS net_spend, coalesce(sum(quantity), 0)::bigint AS units,
        count(DISTINCT year) AS years_with_orders, sum(sum(net)) OVER (PARTITION BY m.category_name) AS overall
    FROM (SELECT category_name, unnest(range(1, 13))::int AS month_num FROM fact_lines GROUP BY category_name) m
    LEFT JOIN fact_lines f ON f.category_name IS NOT DISTINCT FROM m.category_name AND month(order_day) = month_num
    GROUP BY m.category_name, month_num
)
SELECT * EXCLUDE (overall),
    round(if(overall > 0, 12 * net_spend / overall, NULL)::decimal(38, 12), 4) AS seasonal_index,
    row_number() OVER (PARTITION BY category_name ORDER BY net_spend DESC, month_num) = 1 AS is_peak
FROM months
