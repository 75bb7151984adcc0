WITH orders AS (
    SELECT h.id AS shipper_id, year(order_date)::int AS year, h.company AS shipper, shipping_fee,
        if(shipped_date::date >= order_date::date, shipped_date::date - order_date::date, NULL)::int AS days,
        shipped_date::date > required_date AS is_late
    FROM src_orders o LEFT JOIN src_shippers h ON h.id = o.shipper_id
    WHERE order_date IS NOT NULL
)
SELECT shipper_id, year, shipper, count(*) AS order_count, coalesce(sum(shipping_fee), 0) AS freight,
    count(days) AS shipped_orders, list_sort(list(days))[(count(days) + 1) // 2] AS median_days,
    list_sort(list(days))[(9 * count(days) + 9) // 10] AS p90_days, count(days) FILTER (is_late) AS late_orders
FROM orders
GROUP BY shipper_id, year, shipper
