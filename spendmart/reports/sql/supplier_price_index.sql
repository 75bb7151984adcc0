WITH sold AS (
    SELECT supplier_id, supplier, product_id, year, sum(net) AS spend, sum(quantity)::bigint AS units
    FROM fact_lines
    GROUP BY ALL
    HAVING spend > 0 AND units > 0
)
SELECT c.supplier_id, c.supplier, c.year, count(*) AS compared_products, sum(p.spend) AS at_prior_prices,
    sum(round((c.spend * p.units / c.units)::decimal(38, 8), 2)) AS at_current_prices,
    round((100 * (at_current_prices - at_prior_prices) / at_prior_prices)::decimal(38, 9), 2) AS price_change_pct
FROM sold c JOIN sold p ON p.product_id = c.product_id AND p.year = c.year - 1
GROUP BY c.supplier_id, c.supplier, c.year
