SELECT id AS employee_id, row_number() OVER (ORDER BY id) AS employee_key, first_name || ' ' || last_name AS full_name,
    job_title AS title, NULL::varchar AS title_of_courtesy, NULL::date AS hire_date, city, country_region AS country,
    NULL::bigint AS reports_to_id
FROM src_employees
