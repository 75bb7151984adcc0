-- The images of the closing run are those from which on every image is low.
WITH closing_runs AS (
    SELECT *, row_number() OVER backwards AS age
    FROM product_images
    WINDOW backwards AS (PARTITION BY id ORDER BY changed_at DESC NULLS LAST)
    QUALIFY bool_and(is_low) OVER backwards
)
SELECT id AS product_id, arg_min(available_units, age) AS available_units, arg_min(reorder_level, age) AS reorder_level,
    arg_max_null(changed_at, age) AS low_since
FROM closing_runs
GROUP BY id
