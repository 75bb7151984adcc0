SELECT id AS customer_id, row_number() OVER (ORDER BY min(load), id) AS customer_key, min(load) AS assigned_in_load
FROM (SELECT id, 1 AS load FROM src_customers UNION ALL SELECT id, 2 FROM src_customer_changes)
GROUP BY id
