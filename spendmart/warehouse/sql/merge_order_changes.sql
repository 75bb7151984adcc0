WITH old_fact AS (
    SELECT line_id, order_id, customer_id, employee_id, shipper_id,
        strftime(order_day, '%Y%m%d')::int AS order_date_key, strftime(shipped_day, '%Y%m%d')::int AS shipped_date_key,
        shipping_fee AS freight, net AS net_amount
    FROM fact_lines
),
new_fact AS (
    SELECT d.id AS line_id, order_id, customer_id, employee_id, h.id AS shipper_id,
        strftime(order_date, '%Y%m%d')::int AS order_date_key,
        strftime(shipped_date, '%Y%m%d')::int AS shipped_date_key, shipping_fee AS freight, net AS net_amount
    FROM priced_details d
    JOIN current_orders o ON o.id = d.order_id
    JOIN supplied_products p ON p.id = d.product_id
    JOIN src_customers c ON c.id = o.customer_id
    JOIN src_employees e ON e.id = o.employee_id
    LEFT JOIN src_shippers h ON h.id = o.shipper_id
    WHERE d.is_storable AND o.order_date::date <= (SELECT last_day FROM current_span)
)
SELECT line_id, if(line_id IN (SELECT line_id FROM old_fact), 'update', 'insert') AS action, * EXCLUDE (line_id)
FROM (FROM new_fact EXCEPT FROM old_fact)
UNION ALL
SELECT line_id, 'delete', * EXCLUDE (line_id) FROM old_fact ANTI JOIN new_fact USING (line_id)
