WITH demand AS (
    SELECT product_id AS id, sum(quantity)::bigint AS units
    FROM src_order_details d JOIN src_orders o ON o.id = d.order_id
    WHERE (SELECT max(order_date)::date FROM src_orders) - order_date::date < 90
    GROUP BY product_id
)
SELECT id AS product_id, units_in_stock, reorder_level, coalesce(units, 0) AS units_last_90_days,
    round(if(units > 0, 90 * if(units_in_stock < 0, 0, units_in_stock::bigint) / units, NULL)::decimal(38, 8), 1)
        AS days_of_cover
FROM (SELECT DISTINCT ON (id) * FROM product_images ORDER BY changed_at DESC NULLS LAST)
LEFT JOIN demand USING (id)
WHERE discontinued = 0
