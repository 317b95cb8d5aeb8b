-- Each current entry with what its receipts say.
SELECT
    e.*,
    count(*) FILTER (r.ok) > 0 AS acknowledged,
    count(r.receipt_id) AS sends,
    coalesce(max(r.attempt), 0) AS attempts,
    first(r.error ORDER BY r.sent_at DESC, r.receipt_id DESC) AS last_error
FROM current_entries e
LEFT JOIN receipts r ON r.profile_key = e.profile_key AND r.payload_hash = e.payload_hash
GROUP BY ALL
