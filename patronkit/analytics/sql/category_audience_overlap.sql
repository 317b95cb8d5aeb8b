WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY category_id) AS buyers
    FROM (SELECT DISTINCT profile_key, category_id FROM category_orders)
)
SELECT
    a.category_id AS category_a,
    b.category_id AS category_b,
    a.buyers AS buyers_a,
    b.buyers AS buyers_b,
    count(*) AS buyers_both,
    count(*) * (SELECT count(DISTINCT profile_key) FROM members) / (a.buyers * b.buyers) AS lift
FROM members a
JOIN members b ON a.profile_key = b.profile_key AND a.category_id < b.category_id
GROUP BY a.category_id, b.category_id, a.buyers, b.buyers
