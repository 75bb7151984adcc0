SELECT supplier_id, date_trunc('week', order_day)::date AS week_start, sum(net) AS net_spend,
    sum(quantity)::bigint AS units, count(*) AS line_count, max(received_at) AS last_received_at
FROM fact_lines
GROUP BY ALL
