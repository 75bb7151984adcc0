SELECT d.id AS line_id, d.order_id, d.product_id, o.customer_id, o.order_date,
    greatest(d.received_at, o.received_at) AS matched_at, d.received_at < o.received_at AS line_came_first,
    d.net AS net_amount
FROM priced_details d JOIN src_orders o ON o.id = d.order_id
WHERE d.received_at BETWEEN o.received_at - INTERVAL 168 HOUR AND o.received_at + INTERVAL 168 HOUR
