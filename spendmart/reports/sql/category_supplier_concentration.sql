WITH shares AS (
    SELECT category_name, year, sum(net) AS spend, sum(sum(net)) OVER (PARTITION BY category_name, year) AS overall,
        sum(sum(net)) OVER (PARTITION BY category_name, year ORDER BY sum(net) DESC, supplier_id) - sum(net) AS ahead
    FROM fact_lines
    GROUP BY category_name, year, supplier_id
    HAVING sum(net) > 0
)
SELECT category_name, year, count(*) AS supplier_count, sum(spend) AS net_spend,
    round((100 * max(spend) / sum(spend))::decimal(38, 9), 2) AS top_share_pct,
    sum((100 * spend / overall) ** 2) AS hhi,
    count(*) FILTER (100 * ahead < 80 * overall) AS suppliers_for_80_pct
FROM shares
GROUP BY category_name, year
