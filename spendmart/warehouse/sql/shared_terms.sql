-- Terms that the definitions of all queries may use.
WITH span AS (
    SELECT min(order_date)::date AS first_day, greatest(min(order_date), max(shipped_date))::date AS last_day
    FROM src_orders
),
supplied_products AS (
    SELECT p.*, s.id AS supplier_id, s.company AS supplier, s.country_region AS supplier_country
    FROM src_products p
    JOIN src_suppliers s ON s.id::varchar = regexp_extract(p.supplier_ids, '^[^;,]*')
),
listed_suppliers AS (
    SELECT DISTINCT p.id AS product_id, s.id AS supplier_id
    FROM (SELECT id, unnest(regexp_split_to_array(supplier_ids, '[;,]')) AS entry FROM src_products) p
    JOIN src_suppliers s ON s.id::varchar = p.entry
),
priced_details AS (
    SELECT *,
        (unit_price::decimal(24, 2) * quantity)::decimal(24, 2) AS gross,
        round(gross * (1 - discount), 2) AS net,
        coalesce(abs(gross) < 10000000000 AND abs(net) < 10000000000, false) AS is_storable
    FROM src_order_details
),
fact_lines AS (
    SELECT d.id AS line_id, d.* EXCLUDE (id, is_storable), o.customer_id, o.employee_id, h.id AS shipper_id,
        p.product_name, p.category AS category_name, p.supplier_id, p.supplier, p.supplier_country,
        o.order_date::date AS order_day, year(o.order_date)::int AS year, o.shipped_date::date AS shipped_day,
        o.required_date, o.shipping_fee
    FROM priced_details d
    JOIN src_orders o ON o.id = d.order_id
    JOIN supplied_products p ON p.id = d.product_id
    JOIN src_customers c ON c.id = o.customer_id
    JOIN src_employees e ON e.id = o.employee_id
    LEFT JOIN src_shippers h ON h.id = o.shipper_id
    WHERE d.is_storable AND o.order_date::date <= (SELECT last_day FROM span)
),
current_orders AS (
    SELECT * FROM (
        SELECT * FROM (FROM src_order_changes UNION ALL BY NAME FROM src_orders)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    )
    WHERE deleted IS NOT TRUE
),
current_span AS (
    SELECT min(order_date)::date AS first_day, greatest(min(order_date), max(shipped_date))::date AS last_day
    FROM current_orders
),
supplier_images AS (
    SELECT * FROM (FROM src_supplier_changes UNION ALL BY NAME FROM src_suppliers)
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
),
product_images AS (
    SELECT *,
        units_in_stock::bigint + coalesce(units_on_order, 0) AS available_units,
        coalesce(discontinued = 0 AND available_units <= reorder_level, false) AS is_low
    FROM (FROM src_product_changes UNION ALL BY NAME FROM src_products)
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
),
product_versions AS (
    WITH states AS (
        SELECT p.id, changed_at, struct_pack(
            product_name := product_name, category_name := category, quantity_per_unit := quantity_per_unit,
            unit_price := list_price, reorder_level := reorder_level, discontinued := discontinued, supplier_id := s.id
        ) AS state
        FROM product_images p LEFT JOIN src_suppliers s ON s.id::varchar = regexp_extract(p.supplier_ids, '^[^;,]*')
    ),
    openers AS (
        FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
    )
    SELECT id AS product_id, (row_number() OVER in_time)::int AS version, state.*, changed_at AS valid_from,
        lead(changed_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
    FROM openers
    WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
),
supplier_versions AS (
    WITH states AS (
        SELECT id, changed_at, struct_pack(
            company_name := company, contact_name := first_name || ' ' || last_name, contact_title := job_title,
            country := country_region, region := state_province, city := city, phone := business_phone,
            fax := fax_number, home_page := web_page
        ) AS state
        FROM supplier_images
    ),
    openers AS (
        FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
    )
    SELECT id AS supplier_id, (row_number() OVER in_time)::int AS version, state.*, changed_at AS valid_from,
        lead(changed_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
    FROM openers
    WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
),
versions_of_lines AS (
    SELECT line_id, p.version AS product_version, s.version AS supplier_version
    FROM fact_lines f
    JOIN src_orders o ON o.id = f.order_id
    JOIN product_versions p ON p.product_id = f.product_id
        AND order_date >= coalesce(p.valid_from, '-infinity') AND order_date < coalesce(p.valid_to, 'infinity')
    LEFT JOIN supplier_versions s ON s.supplier_id = p.supplier_id
        AND order_date >= coalesce(s.valid_from, '-infinity') AND order_date < coalesce(s.valid_to, 'infinity')
)
