SELECT o.id AS order_id, customer_id, o.order_date::date AS order_date, count(d.id) AS line_count,
    count(DISTINCT product_id) AS product_count, coalesce(sum(gross), 0) AS gross_amount,
    coalesce(sum(net), 0) AS net_amount, coalesce(shipping_fee, 0) AS freight, net_amount + freight AS total_amount,
    round(if(net_amount > 0, 100 * freight / net_amount, NULL)::decimal(38, 9), 2) AS freight_pct
FROM src_orders o LEFT JOIN priced_details d ON d.order_id = o.id AND d.net IS NOT NULL
GROUP BY o.id, customer_id, o.order_date, shipping_fee
