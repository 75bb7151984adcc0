WITH spend AS (
    SELECT supplier_id, supplier, supplier_country, sum(net) AS total_net_spend,
        count(DISTINCT order_id) AS order_count, count(*) AS line_item_count,
        sum(sum(net)) OVER (ORDER BY sum(net) DESC, supplier_id) AS so_far, nullif(sum(sum(net)) OVER (), 0) AS overall
    FROM fact_lines
    GROUP BY supplier_id, supplier, supplier_country
)
SELECT supplier_id, supplier, supplier_country, total_net_spend,
    round((100 * total_net_spend / overall)::decimal(38, 9), 2) AS pct_of_total_spend,
    round((100 * so_far / overall)::decimal(38, 9), 2) AS cumulative_pct, order_count, line_item_count
FROM spend
ORDER BY total_net_spend DESC, supplier_id
