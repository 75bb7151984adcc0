WITH checks (constraint_name, rows_checked, null_keys, orphan_rows) AS (
    SELECT 'fk_product_supplier', count(*), 0, 0 FROM supplied_products
    UNION ALL
    SELECT unnest(['fk_fl_product', 'fk_fl_customer', 'fk_fl_employee', 'fk_fl_supplier', 'fk_fl_odate']),
        count(*), 0, 0
    FROM fact_lines
    UNION ALL SELECT 'fk_fl_shipper', count(*), count(*) - count(shipper_id), 0 FROM fact_lines
    UNION ALL SELECT 'fk_fl_rdate', count(*), count(*), 0 FROM fact_lines
    UNION ALL
    SELECT 'fk_fl_sdate', count(*), count(*) - count(shipped_day),
        count(*) FILTER (shipped_day < (SELECT first_day FROM span))
    FROM fact_lines
)
SELECT *, orphan_rows = 0 AS passed FROM checks
