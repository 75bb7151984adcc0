WITH report_rows (report, figure) AS (
    SELECT 'supplier_spend_concentration', sum(net) FROM fact_lines GROUP BY supplier_id
    UNION ALL
    SELECT 'category_spend_qoq', sum(net) FROM fact_lines GROUP BY category_name, year, quarter(order_day)
    UNION ALL
    SELECT 'supplier_days_to_ship', count(*) FROM fact_lines
    WHERE shipped_day >= (SELECT first_day FROM span) GROUP BY supplier_id
    UNION ALL
    SELECT 'product_reorder_volume', sum(quantity)::bigint
    FROM supplied_products p LEFT JOIN fact_lines f ON f.product_id = p.id WHERE discontinued = 0 GROUP BY p.id
    UNION ALL
    (SELECT 'top_products_by_revenue', sum(net) FROM fact_lines GROUP BY product_id ORDER BY 2 DESC LIMIT 10)
    UNION ALL
    SELECT 'customer_value_segments', sum(net) FROM fact_lines GROUP BY customer_id
    UNION ALL
    SELECT 'sales_rep_yoy', sum(net) FROM fact_lines GROUP BY employee_id, year
),
reports (report) AS (
    VALUES ('supplier_spend_concentration'), ('category_spend_qoq'), ('supplier_days_to_ship'),
        ('product_reorder_volume'), ('top_products_by_revenue'), ('customer_value_segments'), ('sales_rep_yoy')
)
SELECT reports.report, count(report_rows.report) AS row_count, coalesce(sum(figure), 0) AS control_total
FROM reports LEFT JOIN report_rows ON report_rows.report = reports.report
GROUP BY reports.report
