SELECT supplier_id, supplier, count(*) AS rated_lines, count(*) FILTER (days_late > 0) AS late_lines,
    round((100 * late_lines / rated_lines)::decimal(38, 9), 2) AS late_pct,
    round((avg(days_late) FILTER (days_late > 0))::decimal(38, 9), 1) AS avg_days_late
FROM (SELECT *, shipped_day - required_date AS days_late FROM fact_lines)
WHERE days_late IS NOT NULL
GROUP BY supplier_id, supplier
ORDER BY late_pct DESC, supplier_id
