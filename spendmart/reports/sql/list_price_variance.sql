SELECT product_id, year(order_date)::int AS year, count(*) AS line_count,
    count(*) FILTER (unit_price > list_price) AS lines_above, count(*) FILTER (unit_price < list_price) AS lines_below,
    sum(list_price::decimal(24, 2) * quantity) AS list_amount, sum(gross) AS billed_amount,
    billed_amount - list_amount AS price_variance
FROM priced_details d
JOIN src_orders o ON o.id = d.order_id
ASOF JOIN product_images p ON p.id = d.product_id AND o.order_date >= coalesce(p.changed_at, '-infinity')
WHERE gross IS NOT NULL AND list_price IS NOT NULL AND order_date IS NOT NULL
GROUP BY product_id, year
