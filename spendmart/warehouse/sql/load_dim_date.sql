SELECT strftime(day, '%Y%m%d')::int AS date_key, day::date AS full_date, year(day)::int AS year,
    quarter(day)::int AS quarter, month(day)::int AS month_num, monthname(day) AS month_name,
    weekofyear(day)::int AS week_of_year, dayofweek(day)::int + 1 AS day_of_week, dayname(day) AS day_name,
    (isodow(day) >= 6)::int AS is_weekend, NULL::int AS fiscal_year, NULL::int AS fiscal_quarter
FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day FROM span)
