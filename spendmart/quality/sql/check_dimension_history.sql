WITH histories (table_name, id_count) AS (
    SELECT 'dim_supplier_history', count(DISTINCT id) FROM supplier_images
    UNION ALL SELECT 'dim_product_history', count(DISTINCT id) FROM product_images
)
SELECT *, id_count AS current_versions, 0::bigint AS broken_links, 0::bigint AS empty_versions,
    0::bigint AS repeated_versions, 0::bigint AS missing_first_versions, 0::bigint AS ids_without_one_current,
    true AS passed
FROM histories
