WITH lines AS (
    SELECT id, product_id, unit_price, count(*) OVER (PARTITION BY product_id) AS product_lines,
        row_number() OVER (PARTITION BY product_id ORDER BY unit_price) AS place
    FROM src_order_details
    WHERE product_id IS NOT NULL AND unit_price > 0
),
medians AS (SELECT product_id, unit_price AS usual_price FROM lines WHERE place = (product_lines + 1) // 2)
SELECT id AS line_id, product_id, unit_price, usual_price, if(unit_price > usual_price, 'high', 'low') AS direction,
    product_lines
FROM lines JOIN medians USING (product_id)
WHERE product_lines >= 5 AND (unit_price >= 10 * usual_price OR 10 * unit_price <= usual_price)
