-- The query also returns order_line_key, of which only uniqueness is promised.
SELECT line_id, order_id, product_id, customer_id, employee_id, supplier_id, shipper_id,
    strftime(order_day, '%Y%m%d')::int AS order_date_key, gross AS gross_amount, net AS net_amount
FROM fact_lines
