SELECT year(order_date)::int AS year, p.category AS category_name, s.country_region AS supplier_country,
    count(*) AS line_count, sum(net) AS net_spend, count(*) - count(s.id) AS unresolved_lines
FROM priced_details d
JOIN src_orders o ON o.id = d.order_id
ASOF LEFT JOIN product_images p ON p.id = d.product_id AND o.order_date >= coalesce(p.changed_at, '-infinity')
ASOF LEFT JOIN supplier_images s
    ON s.id::varchar = regexp_extract(p.supplier_ids, '^[^;,]*') AND o.order_date >= coalesce(s.changed_at, '-infinity')
WHERE net IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
