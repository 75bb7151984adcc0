SELECT 'spend_concentration' AS page, count(DISTINCT supplier_id) AS row_count, 'net spend' AS headline,
    coalesce(sum(net), 0) AS headline_value
FROM fact_lines
UNION ALL
SELECT 'supplier_performance', (SELECT count(*) FROM src_suppliers), 'late lines', count(*)
FROM fact_lines WHERE shipped_day > required_date
UNION ALL
SELECT 'inventory_risk', count(*), 'units short', coalesce(sum(shortfall), 0)::bigint
FROM (
    SELECT *, reorder_level::bigint - units_in_stock - coalesce(units_on_order, 0) AS shortfall FROM supplied_products
)
WHERE discontinued = 0 AND shortfall >= 0
UNION ALL
SELECT 'discount_analysis', count(DISTINCT product_id) + count(DISTINCT [category_name]) + least(count(*), 1),
    'discount leakage', coalesce(sum(gross - net), 0)
FROM fact_lines
UNION ALL
SELECT 'customer_segments', count(DISTINCT customer_id), 'orders', count(DISTINCT order_id) FROM fact_lines
