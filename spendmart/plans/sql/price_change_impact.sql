WITH changes AS (
    SELECT product_id, version, valid_from AS changed_at, supplier_id,
        lag(unit_price) OVER (PARTITION BY product_id ORDER BY version) AS old_price, unit_price AS new_price
    FROM product_versions
    QUALIFY old_price != new_price
),
demand AS (
    SELECT product_id, version,
        coalesce(sum(quantity) FILTER (days_since BETWEEN -90 AND -1), 0)::bigint AS units_before,
        coalesce(sum(net) FILTER (days_since BETWEEN -90 AND -1), 0) AS net_before,
        coalesce(sum(quantity) FILTER (days_since BETWEEN 1 AND 90), 0)::bigint AS units_after,
        coalesce(sum(net) FILTER (days_since BETWEEN 1 AND 90), 0) AS net_after
    FROM (SELECT *, order_day - changed_at::date AS days_since FROM changes LEFT JOIN fact_lines USING (product_id))
    GROUP BY ALL
),
in_cents AS (SELECT *, (100 * old_price)::bigint AS base, (100 * (new_price - old_price))::bigint AS rise FROM changes)
SELECT c.product_id, c.version, changed_at, c.supplier_id, s.company_name AS supplier, old_price, new_price,
    CASE WHEN base > 0 THEN sign(rise) * ((20000 * abs(rise) + base) // (2 * base)) * 0.01 END AS change_pct,
    units_before, net_before, units_after, net_after
FROM in_cents c
JOIN demand USING (product_id, version)
LEFT JOIN supplier_versions s ON s.supplier_id = c.supplier_id
    AND changed_at >= coalesce(s.valid_from, '-infinity') AND changed_at < coalesce(s.valid_to, 'infinity')
