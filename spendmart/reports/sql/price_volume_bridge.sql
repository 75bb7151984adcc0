WITH sold AS (SELECT product_id, year, sum(net) AS net, sum(quantity)::bigint AS units FROM fact_lines GROUP BY ALL),
changes AS (
    SELECT category AS category_name, year, c.net, p.net AS prior_net,
        coalesce(c.net, 0) - coalesce(p.net, 0) AS change,
        if(c.units > 0 AND p.units > 0, round((p.net * (c.units - p.units) / p.units)::decimal(38, 8), 2), NULL)
            AS volume
    FROM sold c
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM sold) p USING (product_id, year)
    JOIN src_products ON id = product_id
)
SELECT category_name, year, sum(net) AS net_spend, coalesce(sum(prior_net), 0) AS prior_spend,
    coalesce(sum(volume), 0) AS volume_effect, coalesce(sum(change - volume), 0) AS price_effect,
    coalesce(sum(change) FILTER (volume IS NULL), 0) AS assortment_effect
FROM changes
GROUP BY category_name, year
HAVING count(net) > 0
