WITH ranked AS (
    SELECT
        profile_key, id, guest_id, email,
        row_number() OVER (
            ORDER BY created_at NULLS FIRST, id NULLS FIRST, guest_id NULLS FIRST, email NULLS FIRST
        ) AS place
    FROM customer_rows
    WHERE profile_key IS NOT NULL
), claims AS (
    SELECT
        guest_id,
        profile_key,
        max(place) = max(max(place)) OVER (PARTITION BY guest_id) AS wins,
        count(*) OVER (PARTITION BY guest_id) = 1 AS alone
    FROM ranked
    WHERE id <> 0 AND guest_id <> 0
    GROUP BY guest_id, profile_key
), possible AS (
    SELECT
        CASE
            WHEN customer_id <> 0 THEN 'uid' || customer_id
            ELSE coalesce(c.profile_key, 'gid' || o.guest_id)
        END AS buyer,
        count(*) FILTER (wins IS NOT FALSE) AS won,
        count(*) FILTER (alone IS NOT FALSE) AS fewest,
        count(*) AS most
    FROM shop_orders o
    LEFT JOIN claims c ON c.guest_id = CASE WHEN coalesce(customer_id, 0) = 0 THEN o.guest_id END
    GROUP BY buyer
)
SELECT
    profile_key,
    last(email ORDER BY place) AS email,
    coalesce(any_value(won), 0) AS num_orders,
    count(DISTINCT [email]) AS possible_emails,
    coalesce(any_value(fewest), 0) AS min_orders,
    coalesce(any_value(most), 0) AS max_orders
FROM ranked
LEFT JOIN possible ON buyer = profile_key
GROUP BY profile_key
