SELECT id AS product_id, row_number() OVER (ORDER BY id) AS product_key, product_name, NULL::int AS category_id,
    category AS category_name, NULL::varchar AS category_description, quantity_per_unit, list_price AS unit_price,
    NULL::int AS units_in_stock, NULL::int AS units_on_order, reorder_level, discontinued, supplier_id
FROM supplied_products
