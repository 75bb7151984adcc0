WITH RECURSIVE chains (member, superior) AS (
    SELECT id, id FROM src_employees
    UNION
    SELECT member, m.id
    FROM chains JOIN src_employees e ON e.id = superior JOIN src_employees m ON m.id = e.reports_to_id
),
tops AS (SELECT e.id FROM src_employees e ANTI JOIN src_employees m ON m.id = e.reports_to_id),
upward AS (
    SELECT member AS employee_id, max(tops.id) AS top_id, if(top_id IS NULL, NULL, count(*) - 1)::int AS depth
    FROM chains LEFT JOIN tops ON tops.id = superior
    GROUP BY member
),
sales AS (SELECT employee_id AS member, sum(net) AS net FROM fact_lines GROUP BY employee_id),
downward AS (
    SELECT superior AS employee_id, count(*) AS team_size, coalesce(sum(net) FILTER (member = superior), 0) AS own_net,
        coalesce(sum(net), 0) AS team_net
    FROM chains LEFT JOIN sales USING (member)
    GROUP BY superior
)
SELECT * FROM upward JOIN downward USING (employee_id)
