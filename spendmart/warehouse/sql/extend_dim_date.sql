WITH days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day, load
    FROM (SELECT *, 1 AS load FROM span UNION ALL SELECT *, 2 FROM current_span)
)
SELECT strftime(day, '%Y%m%d')::int AS date_key, day::date AS full_date, year(day)::int AS year,
    quarter(day)::int AS quarter, weekofyear(day)::int AS week_of_year, dayofweek(day)::int + 1 AS day_of_week,
    min(load) AS added_by_load
FROM days
GROUP BY day
