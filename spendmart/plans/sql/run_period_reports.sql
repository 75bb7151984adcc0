WITH periods (period_start, period_end) AS (
    VALUES (DATE '2022-11-15', DATE '2023-02-14'), (DATE '2024-01-01', DATE '2024-12-31')
),
lines AS (FROM fact_lines JOIN periods ON order_day BETWEEN period_start AND period_end),
report_rows (period_start, report, figure) AS (
    SELECT period_start, 'supplier_spend_concentration', sum(net) FROM lines GROUP BY period_start, supplier_id
    UNION ALL
    SELECT period_start, 'category_spend_qoq', sum(net) FROM lines
    GROUP BY period_start, category_name, year, quarter(order_day)
    UNION ALL
    SELECT period_start, 'supplier_days_to_ship', count(*) FROM lines
    WHERE shipped_day >= (SELECT first_day FROM span) GROUP BY period_start, supplier_id
    UNION ALL
    SELECT period_start, 'product_reorder_volume', sum(quantity)::bigint
    FROM (SELECT period_start, id AS product_id FROM periods, supplied_products WHERE discontinued = 0)
    LEFT JOIN lines USING (period_start, product_id) GROUP BY period_start, product_id
    UNION ALL
    SELECT period_start, 'top_products_by_revenue', sum(net) FROM lines GROUP BY period_start, product_id
    QUALIFY row_number() OVER (PARTITION BY period_start ORDER BY sum(net) DESC) <= 10
    UNION ALL
    SELECT period_start, 'customer_value_segments', sum(net) FROM lines GROUP BY period_start, customer_id
    UNION ALL
    SELECT period_start, 'sales_rep_yoy', sum(net) FROM lines GROUP BY period_start, employee_id, year
),
reports (report) AS (
    VALUES ('supplier_spend_concentration'), ('category_spend_qoq'), ('supplier_days_to_ship'),
        ('product_reorder_volume'), ('top_products_by_revenue'), ('customer_value_segments'), ('sales_rep_yoy')
)
SELECT period_start, period_end, report, count(report_rows.report) AS row_count,
    coalesce(sum(figure), 0) AS control_total
FROM (FROM periods, reports) LEFT JOIN report_rows USING (period_start, report)
GROUP BY ALL
