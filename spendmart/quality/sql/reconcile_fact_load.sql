WITH judged AS (
    SELECT d.id, d.order_id, d.net, CASE
        WHEN o.id IS NULL THEN 'no_order'
        WHEN p.id IS NULL THEN 'no_product'
        WHEN p.id NOT IN (SELECT id FROM supplied_products) THEN 'no_supplier'
        WHEN c.id IS NULL THEN 'no_customer'
        WHEN e.id IS NULL THEN 'no_employee'
        WHEN o.order_date IS NULL OR o.order_date::date > (SELECT last_day FROM span) THEN 'outside_calendar'
        WHEN NOT d.is_storable THEN 'bad_amount'
        ELSE 'loaded'
    END AS outcome
    FROM priced_details d
    LEFT JOIN src_orders o ON o.id = d.order_id
    LEFT JOIN src_products p ON p.id = d.product_id
    LEFT JOIN src_customers c ON c.id = o.customer_id
    LEFT JOIN src_employees e ON e.id = o.employee_id
),
outcomes (outcome) AS (
    VALUES ('no_order'), ('no_product'), ('no_supplier'), ('no_customer'), ('no_employee'), ('outside_calendar'),
        ('bad_amount'), ('loaded')
)
SELECT outcome, count(id) AS line_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(net) FILTER (abs(net) < 10000000000), 0) AS net_amount,
    if(outcome = 'loaded', line_count, 0) AS fact_rows
FROM outcomes LEFT JOIN judged USING (outcome)
GROUP BY outcome
