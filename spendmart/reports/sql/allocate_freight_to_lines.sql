-- Worked in whole cents, because DuckDB divides decimals as floating-point numbers.
WITH weighted AS (
    SELECT d.id AS line_id, order_id, net, (100 * shipping_fee)::hugeint AS fee,
        if(max(net) OVER (PARTITION BY order_id) > 0, 100 * greatest(net, 0), 1)::hugeint AS weight
    FROM priced_details d JOIN src_orders o ON o.id = d.order_id
    WHERE net IS NOT NULL AND shipping_fee IS NOT NULL
),
shares AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id ORDER BY line_id) AS so_far,
        sum(weight) OVER (PARTITION BY order_id) AS overall,
        (sign(fee) * ((2 * abs(fee) * so_far + overall) // (2 * overall)))::bigint AS share
    FROM weighted
)
SELECT line_id, order_id, net AS net_amount,
    (share - lag(share, 1, 0) OVER (PARTITION BY order_id ORDER BY line_id)) * 0.01 AS allocated_freight,
    net + allocated_freight AS landed_amount
FROM shares
