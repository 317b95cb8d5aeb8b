SELECT
    profile_key,
    payload_hash,
    min(accepted_before) AS first_ok_at,
    count(*) AS needless_sends,
    count(*) FILTER (ok) AS accepted_again
FROM (
    SELECT
        *,
        min(CASE WHEN ok THEN sent_at END) OVER (
            PARTITION BY profile_key, payload_hash ORDER BY sent_at, receipt_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS accepted_before
    FROM receipts
)
WHERE accepted_before IS NOT NULL
GROUP BY profile_key, payload_hash
