SELECT
    if(profile_key LIKE 'uid%', 'registered', 'guest') AS kind,
    list(spend ORDER BY spend) AS spends
FROM (
    SELECT profile_key, sum(payment) AS spend
    FROM buyer_orders
    WHERE payable AND payment IS NOT NULL
    GROUP BY profile_key
)
GROUP BY kind
