SELECT id AS order_id, customer_id, employee_id, order_date, required_date, shipping_fee, change_id AS last_change_id
FROM current_orders
WHERE shipped_date IS NULL
