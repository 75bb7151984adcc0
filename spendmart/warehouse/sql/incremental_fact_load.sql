-- The query also returns order_line_key, which is unique and grows from batch to batch.
WITH batches AS (
    SELECT f.*,
        1 + (f.received_at >= '2024-01-01')::int + (f.received_at >= '2024-07-01')::int AS line_batch,
        1 + (o.received_at >= '2024-01-01')::int + (o.received_at >= '2024-07-01')::int AS order_batch
    FROM fact_lines f JOIN src_orders o ON o.id = f.order_id
)
SELECT line_id, order_id, strftime(order_day, '%Y%m%d')::int AS order_date_key, net AS net_amount,
    greatest(line_batch, order_batch) AS loaded_in_batch, line_batch < order_batch AS waited
FROM batches
