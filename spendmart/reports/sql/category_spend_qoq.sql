SELECT category_name, year, quarter, year || '-Q' || quarter AS period, sum(net) AS net_spend,
    sum(quantity)::bigint AS units_ordered,
    lag(sum(net)) OVER (PARTITION BY category_name ORDER BY year, quarter) AS prior_quarter_spend,
    round((100 * (net_spend - prior_quarter_spend) / nullif(prior_quarter_spend, 0))::decimal(38, 9), 2)
        AS qoq_growth_pct
FROM (SELECT *, quarter(order_day)::int AS quarter FROM fact_lines)
GROUP BY category_name, year, quarter
ORDER BY category_name NULLS FIRST, year, quarter
