WITH loads AS (
    SELECT *, TIMESTAMP '2025-01-01' AS loaded_at FROM src_employees
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-02-01' AS loaded_at FROM src_employee_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id AS employee_id, row_number() OVER (ORDER BY earliest.loaded_at, id) AS employee_key,
    latest.first_name || ' ' || latest.last_name AS full_name, latest.job_title AS title, earliest.city,
    earliest.country_region AS country, earliest.loaded_at AS created_at, latest.loaded_at AS updated_at
FROM (SELECT DISTINCT ON (id) * FROM loads ORDER BY loaded_at) earliest
JOIN (SELECT DISTINCT ON (id) * FROM loads ORDER BY loaded_at DESC) latest USING (id)
