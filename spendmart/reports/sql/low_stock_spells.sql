WITH marked AS (
    SELECT *, lead(changed_at) OVER in_time AS next_at, is_low AND NOT lag(is_low, 1, false) OVER in_time AS opens
    FROM product_images
    WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
)
SELECT id AS product_id, spell_no::int AS spell_no, first(changed_at ORDER BY changed_at NULLS FIRST) AS started_at,
    last(next_at ORDER BY changed_at NULLS FIRST) AS ended_at, count(*) AS image_count,
    min(units_in_stock) AS lowest_stock
FROM (SELECT *, sum(opens::int) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS spell_no FROM marked)
WHERE is_low
GROUP BY id, spell_no
