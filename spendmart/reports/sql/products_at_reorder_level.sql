SELECT id AS product_id, supplier_id, supplier, product_name, category AS category_name, reorder_level,
    units_in_stock::bigint + coalesce(units_on_order, 0) AS available_units,
    reorder_level - available_units AS shortfall,
    count(*) OVER (PARTITION BY supplier_id) AS supplier_products_at_risk
FROM supplied_products
WHERE discontinued = 0 AND available_units <= reorder_level
