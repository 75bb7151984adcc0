SELECT supplier_id, supplier, count(*) AS total_lines,
    round(avg(shipped_day - order_day)::decimal(38, 9), 1) AS avg_days_to_ship,
    min(shipped_day - order_day)::int AS min_days_to_ship, max(shipped_day - order_day)::int AS max_days_to_ship
FROM fact_lines
WHERE shipped_day >= (SELECT first_day FROM span)
GROUP BY supplier_id, supplier
ORDER BY avg_days_to_ship DESC, supplier_id
