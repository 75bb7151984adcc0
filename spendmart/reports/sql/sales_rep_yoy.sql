SELECT employee_id, first_name || ' ' || last_name AS employee, job_title AS title, year, sum(net) AS annual_net_sales,
    count(DISTINCT order_id) AS orders_handled,
    round((annual_net_sales / orders_handled)::decimal(38, 8), 2) AS avg_order_value,
    lag(sum(net)) OVER (PARTITION BY employee_id ORDER BY year) AS prior_year_sales,
    round((100 * (annual_net_sales - prior_year_sales) / nullif(prior_year_sales, 0))::decimal(38, 9), 2)
        AS yoy_growth_pct
FROM fact_lines JOIN src_employees e ON e.id = employee_id
GROUP BY employee_id, first_name, last_name, job_title, year
ORDER BY employee NULLS FIRST, year, employee_id
