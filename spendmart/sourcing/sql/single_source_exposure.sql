WITH sourcing AS (SELECT product_id, count(*) = 1 AS is_single FROM listed_suppliers GROUP BY product_id)
SELECT supplier_id, supplier, count(DISTINCT product_id) AS product_count,
    count(DISTINCT product_id) FILTER (is_single) AS single_source_products, sum(net) AS net_spend,
    coalesce(sum(net) FILTER (is_single), 0) AS single_source_spend,
    round(if(net_spend > 0, 100 * single_source_spend / net_spend, NULL)::decimal(38, 9), 2) AS single_source_pct
FROM fact_lines JOIN sourcing USING (product_id)
GROUP BY supplier_id, supplier
