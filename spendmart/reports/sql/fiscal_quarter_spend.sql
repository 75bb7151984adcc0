WITH quarters AS (
    SELECT category_name, year + (month(order_day) >= 7)::int AS fiscal_year,
        [3, 4, 1, 2][quarter(order_day)] AS fiscal_quarter, sum(net) AS net_spend
    FROM fact_lines
    GROUP BY ALL
)
SELECT q.*,
    sum(q.net_spend) OVER (PARTITION BY q.category_name, q.fiscal_year ORDER BY q.fiscal_quarter) AS fiscal_ytd_spend,
    p.net_spend AS same_quarter_last_year,
    round((100 * (q.net_spend - p.net_spend) / nullif(p.net_spend, 0))::decimal(38, 9), 2) AS yoy_growth_pct
FROM quarters q
LEFT JOIN quarters p ON p.category_name IS NOT DISTINCT FROM q.category_name
    AND p.fiscal_year = q.fiscal_year - 1 AND p.fiscal_quarter = q.fiscal_quarter
