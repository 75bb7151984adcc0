SELECT id AS line_id, min(id) OVER twins AS original_line_id, order_id, product_id, count(*) OVER twins AS group_size,
    net AS net_amount
FROM priced_details
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
WINDOW twins AS (PARTITION BY order_id, product_id, unit_price, quantity, discount)
QUALIFY line_id > original_line_id
