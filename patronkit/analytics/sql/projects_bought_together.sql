WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY project_id) AS project_orders
    FROM (
        SELECT DISTINCT id, project_id
        FROM order_details
        WHERE id IS NOT NULL AND project_id IS NOT NULL
    )
)
SELECT
    a.project_id,
    (row_number() OVER (PARTITION BY a.project_id ORDER BY count(*) DESC, b.project_id))::INTEGER
        AS place,
    b.project_id AS other_project_id,
    count(*) AS shared_orders,
    count(*) / a.project_orders AS confidence
FROM contents a
JOIN contents b ON a.id = b.id AND a.project_id <> b.project_id
GROUP BY a.project_id, a.project_orders, b.project_id
HAVING count(*) >= 2
QUALIFY place <= 5
