WITH RECURSIVE sightings AS (
    SELECT 'uid' || nullif(id, 0) AS account, 'gid' || nullif(guest_id, 0) AS guest
    FROM shop_customers
    UNION
    SELECT 'uid' || nullif(customer_id, 0), 'gid' || nullif(guest_id, 0) FROM shop_orders
),
steps AS (
    SELECT account AS here, guest AS there FROM sightings
    UNION
    SELECT guest, account FROM sightings
),
reach AS (
    SELECT DISTINCT here AS node, here AS member FROM steps WHERE here IS NOT NULL
    UNION
    SELECT node, there FROM reach JOIN steps ON here = member WHERE there IS NOT NULL
)
SELECT
    node,
    min(member) AS cluster_key,
    count(*) AS cluster_size,
    count(*) FILTER (member LIKE 'uid%') AS accounts
FROM reach
GROUP BY node
