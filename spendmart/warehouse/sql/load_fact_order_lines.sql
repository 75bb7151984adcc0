-- The query also returns order_line_key, of which only uniqueness is promised.
SELECT line_id, order_id, product_id, customer_id, employee_id, supplier_id, shipper_id,
    strftime(order_day, '%Y%m%d')::int AS order_date_key, NULL::int AS required_date_key,
    strftime(shipped_day, '%Y%m%d')::int AS shipped_date_key, order_id AS order_id_dd, unit_price, quantity, discount,
    gross AS gross_amount, net AS net_amount, shipping_fee AS freight
FROM fact_lines
