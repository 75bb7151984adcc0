-- DuckDB's levenshtein counts bytes, so it only narrows the search: one code point takes up to four.
WITH records AS (
    SELECT id, company, country_region, regexp_replace(
        translate(company, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^a-z0-9[:^ascii:]]', '', 'g'
    ) AS name
    FROM src_suppliers
    WHERE length(name) >= 5
),
candidates AS MATERIALIZED (
    SELECT a.id AS supplier_a, b.id AS supplier_b, a.company AS company_a, b.company AS company_b, a.name AS name_a,
        b.name AS name_b, coalesce(a.country_region = b.country_region, false) AS same_country
    FROM records a JOIN records b ON a.id < b.id
    WHERE if(abs(length(a.name) - length(b.name)) <= 1, levenshtein(a.name, b.name) <= 4, false)
)
SELECT supplier_a, supplier_b, company_a, company_b, (name_a != name_b)::int AS distance, same_country
FROM candidates
WHERE list_bool_or(list_transform(
    generate_series(0, length(name_a)),
    lambda kept: left(name_a, kept) = left(name_b, kept) AND (
        substr(name_a, kept + 2) IN (substr(name_b, kept + 1), substr(name_b, kept + 2))
        OR substr(name_a, kept + 1) = substr(name_b, kept + 2)
    )
))
