SELECT id AS line_id, order_id, row_number() OVER (ORDER BY received_at, id) AS order_line_key
FROM src_order_details
